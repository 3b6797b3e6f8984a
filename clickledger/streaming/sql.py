"""DuckDB reference queries for the final output of each stream, used as expected test results."""

from clickledger.plans.sql import (
    COMPLETE_VISITS,
    LAST_CAMPAIGN,
    attribution_and_pricing_ctes,
)
from clickledger.reports.sql import JOURNEY_STEPS
from clickledger.sources.sql import VALIDATED_LINES_CTES

CHANNEL_DAILY_STREAM = """
    select session_ts::date as report_date, channel, count(*) as sessions,
        count(*) filter (converted) as conversions, avg(converted::int) as cvr
    from (select distinct * from web_sessions) group by all"""

PRODUCT_DISCOUNT_STREAM = """
    select * exclude (last_order_date), gross_margin_usd / nullif(revenue_usd, 0) as margin_rate,
        last_order_date
    from (
        select product, discount_pct, count(*) as orders, sum(quantity)::bigint as units,
            sum(revenue_usd::decimal(18,2))::double as revenue_usd,
            coalesce(sum(gross_margin_usd::decimal(18,2)), 0)::double as gross_margin_usd,
            max(order_date) as last_order_date
        from (select distinct * from web_orders) group by all)"""

SLIDING_CVR_STREAM = f"""with {COMPLETE_VISITS}
    select channel, window_start, window_start + interval 6 hour as window_end,
        count(*) as sessions, count(*) filter (converted) as conversions, avg(converted::int) as cvr
    from (
        select *, date_trunc('hour', session_ts) - to_hours(unnest(range(6))) as window_start
        from visits where run_date - session_date <= 2)
    group by channel, window_start"""

ATTRIBUTE_STREAM = f"""with {attribution_and_pricing_ctes()}
    select visit_id, session_ts, channel, converted, campaign_id, discount_pct from credited"""

ORDER_INGEST_STREAM = f"""with {attribution_and_pricing_ctes()}
    select session_date as report_date, channel, count(*) as sessions,
        count(*) filter (converted) as conversions, count(revenue) as orders,
        coalesce(sum(revenue), 0)::double as revenue_usd
    from journeys group by all"""

CSV_INGEST_STREAM = f"""with {VALIDATED_LINES_CTES}
    select dataset, coalesce(reason, 'loaded') as outcome, count(*) as line_count,
        count(distinct file_name) as file_count
    from checked_lines group by all"""

SESSION_ORDER_STREAM = """
    select s.session_id, s.channel, s.loaded_on, count(order_id) as timely_orders,
        coalesce(sum(revenue_usd::decimal(18,2)), 0)::double as revenue_usd,
        count(order_id) = 0 as overdue
    from (select distinct * from web_sessions where converted) s
    left join (select distinct * from web_orders) o
        on o.session_id = s.session_id and abs(o.loaded_on - s.loaded_on) <= 2
    group by all"""

BUDGET_ALERT_STREAM = """
    select distinct on (campaign_id) campaign_id, loaded_on as alert_date, click_count,
        (click_count * cpc_usd::decimal(18,2))::double as spend_usd, budget_usd
    from (
        select campaign_id, loaded_on,
            count(*) over (partition by campaign_id order by loaded_on) as click_count
        from web_sessions)
    join campaigns using (campaign_id)
    where budget_usd > 0 and cpc_usd > 0
        and click_count * cpc_usd::decimal(18,2) >= budget_usd::decimal(18,2)
    order by loaded_on"""

_STORED_AND_REQUESTED = f"""
    from campaigns union all by name
    select *, run_date as added_on,
        printf('CMP%04d', {LAST_CAMPAIGN} + row_number() over (order by run_date, request_id))
            as campaign_id
    from campaign_feed"""

CAMPAIGN_FEED_STREAM = f"""with {attribution_and_pricing_ctes(_STORED_AND_REQUESTED)}
    select visit_id, run_date, channel, live_campaigns, campaign_id, discount_pct from credited"""

JOURNEY_STREAM = f"""with {JOURNEY_STEPS}
    select arg_min(session_id, step) as first_session_id, min(visitor_id) as visitor_id,
        min(session_ts) as started_at, max(session_ts) as ended_at, count(*) as sessions,
        arg_min(channel, step) as first_channel, arg_max(channel, step) as last_channel,
        arg_max(converted, step) as converted
    from steps group by journey"""
