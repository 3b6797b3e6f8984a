"""Reference DuckDB SQL that the tests use to compute each job's expected output."""

from clickledger.reports import sql as reports
from clickledger.sources.sql import VALIDATED_LINES_CTES

_PAID = "('paid_search', 'email', 'paid_social')"


def _high_water_mark_sql(table: str, key: str, prefix: str) -> str:
    id_number = f"try_cast(regexp_extract({key}, '^{prefix}([0-9]+)$', 1) as bigint)"
    return f"(select coalesce(max({id_number}), 0) from {table})"


LAST_CAMPAIGN = _high_water_mark_sql("campaigns", "campaign_id", "CMP")
_LAST_SESSION = _high_water_mark_sql("web_sessions", "session_id", "S")
_LAST_ORDER = _high_water_mark_sql("web_orders", "order_id", "ORD")

COMPLETE_VISITS = """
    visits as (
        select distinct *, session_ts::date as session_date from visit_feed
        where session_ts is not null and channel is not null and converted is not null)"""


def attribution_and_pricing_ctes(
    campaigns_sql: str = "select *, null::date as added_on from campaigns",
) -> str:
    """Build the ``visits``, ``credited``, ``priced`` and ``journeys`` CTEs.

    Attribution joins each visit to every active campaign in its channel, then selects one.
    """
    return f"""{COMPLETE_VISITS},
    credited as (
        select v.*, count(campaign_id) over visit as live_campaigns, campaign_id,
            coalesce(discount_pct, 0) as discount_pct
        from visits v left join (from ({campaigns_sql}) where channel in {_PAID}) c
            on c.channel = v.channel and session_date between start_date and end_date
            and coalesce(added_on, '0001-01-01') <= v.run_date
        window visit as (partition by visit_id)
        qualify live_campaigns = 0 or row_number() over (visit order by campaign_id)
            = visit_id % nullif(live_campaigns, 0) + 1),
    priced as (
        select v.*, product, category, base_price_usd, basket.quantity as quantity,
            round(base_price_usd::decimal(12,2) * (1 - discount_pct::decimal(4,2)), 2) as price,
            (price * quantity)::decimal(24,2) as revenue,
            round(revenue * (1 - basket.cogs_rate::decimal(8,4)), 2) as margin
        from credited v join products on product = basket.product
        where converted and basket.quantity > 0),
    journeys as (
        from credited left join (select visit_id, revenue, margin from priced) using (visit_id))"""


HISTORY_BUILD = f"""with {attribution_and_pricing_ctes()}
    select channel, count(*) as sessions, count(campaign_id) as attributed,
        count(*) filter (converted) as conversions, avg(converted::int) as cvr,
        count(revenue) as orders, coalesce(sum(revenue), 0)::double as revenue_usd,
        coalesce(sum(margin), 0)::double as gross_margin_usd
    from journeys group by all"""

ALLOCATE_IDS = f"""with {COMPLETE_VISITS}
    select visit_id, run_date,
        {_LAST_SESSION} + row_number() over (order by run_date, visit_id) as session_no,
        printf('S%07d', {_LAST_SESSION} + row_number() over (order by run_date, visit_id))
            as session_id
    from visits"""

ATTRIBUTE_VISITS = f"""with {attribution_and_pricing_ctes()}
    select visit_id, session_date, channel, live_campaigns, campaign_id, discount_pct
    from credited"""

PRICE_ORDERS = f"""with {attribution_and_pricing_ctes()}
    select visit_id, channel, campaign_id, session_date as order_date, product, category,
        base_price_usd, discount_pct, price::double as final_price_usd, quantity,
        revenue::double as revenue_usd, margin::double as gross_margin_usd
    from priced"""

SCAN_CSV_TYPED = (
    f"with {VALIDATED_LINES_CTES} select * exclude (file_name) from good_sessions"
)

SCAN_CSV_REJECTS = f"""with {VALIDATED_LINES_CTES}
    select line_id, dataset, file_name, line_no, reason, field_no, line_text
    from checked_lines where reason is not null"""

CSV_ROUND_TRIP = """
    select * replace (nullif(campaign_id, '') as campaign_id, nullif(channel, '') as channel,
        nullif(campaign_name, '') as campaign_name)
    from campaigns"""

WAREHOUSE_LOAD = f"""with {VALIDATED_LINES_CTES},
    dates as (
        select line_id, start_date as dated from good_campaigns
        union all select line_id, session_ts::date from good_sessions
        union all select line_id, order_date from good_orders)
    select dataset, file_name, count(*) filter (line_no > 1) as data_lines,
        data_lines - count(dated) as bad_lines, bad_lines = 0 as accepted,
        if(accepted, data_lines, 0) as rows_loaded, if(accepted, min(dated), null) as first_date,
        if(accepted, max(dated), null) as last_date
    from export_lines left join dates using (line_id) group by dataset, file_name"""

EXPORT_TO_REPORT = f"""with {VALIDATED_LINES_CTES}
    select channel, count(start_date) as campaigns, count(converted) as sessions,
        count(*) filter (converted) as conversions, avg(converted::int) as cvr,
        count(order_id) as orders,
        coalesce(sum(revenue_usd::decimal(18,2)), 0)::double as revenue_usd,
        coalesce(sum(budget_usd::decimal(18,2)), 0)::double as spend_usd,
        coalesce(sum(revenue_usd::decimal(18,2)), 0)::double / nullif(spend_usd, 0) as roas
    from (
        (select distinct on (campaign_id) * from good_campaigns order by line_id desc)
        union all by name
        (select distinct on (session_id) * from good_sessions order by line_id desc)
        union all by name
        (select distinct on (order_id) * from good_orders order by line_id desc))
    group by channel"""

LOAD_ROW_COUNTS = """
    select dataset, count(*) as rows_exported, count(distinct id) filter (filled) as rows_loaded,
        count(*) filter (not filled) as rows_quarantined,
        rows_exported - rows_loaded - rows_quarantined as rows_superseded
    from (
        select 'campaigns', campaign_id, '' not in (campaign_id, channel) from campaigns
        union all select 'sessions', session_id, '' not in (session_id, channel) from web_sessions
        union all
        select 'orders', order_id, '' not in (order_id, session_id, channel, product)
        from web_orders
    ) stored (dataset, id, filled)
    group by all"""

LOAD_APPEND = f"""with {VALIDATED_LINES_CTES}
    select order_date, count(loaded_on) as rows_before, count(line_id) as rows_appended,
        count(*) as rows_after, sum(revenue_usd::decimal(18,2))::double as revenue_usd
    from (from web_orders union all by name from good_orders) group by all"""

IDEMPOTENT_APPEND = f"""with {VALIDATED_LINES_CTES}
    select session_ts::date as session_date, count(loaded_on) as rows_before,
        count(line_id) as appended_first, 0::bigint as appended_second, count(*) as rows_after
    from (
        from web_sessions union all by name (
            select distinct on (session_id) *
            from good_sessions anti join web_sessions using (session_id) order by line_id))
    group by all"""

MERGE_SESSION_REVISIONS = f"""with {VALIDATED_LINES_CTES}
    select session_id,
        if(session_id in (select session_id from web_sessions), 'updated', 'inserted')
            as change_type,
        * exclude (session_id)
    from (
        (select distinct on (session_id) * exclude (line_id, file_name)
            from good_sessions order by line_id desc)
        except select * exclude (loaded_on) from web_sessions)"""

PARTITION_PRUNED_SCAN = f"""
    select session_id, session_ts::date as session_date, session_ts, channel, campaign_id,
        discount_pct, device, country
    from web_sessions
    where converted and channel in {_PAID} and session_date between '2024-02-26' and '2024-03-03'"""

COMPACT_SESSIONS = """
    select session_ts::date as session_date, count(*) as rows_before,
        count(distinct session_id) as rows_after, rows_before - rows_after as copies_removed,
        count(distinct session_id) filter (converted) as conversions_after,
        count(distinct loaded_on) as runs
    from web_sessions group by session_date"""

REPAIR_MISSING_ORDERS = f"""
    select printf('ORD%07d', {_LAST_ORDER} + row_number() over (
            order by try_cast(regexp_extract(session_id, '^S([0-9]+)$', 1) as bigint), session_id))
            as order_id,
        session_id, channel, campaign_id, discount_pct, session_ts::date as order_date,
        loaded_on as run_date
    from (select distinct * from web_sessions where converted)
    anti join web_orders using (session_id)"""

_REGISTERED = f"""
    from campaigns union all by name
    select printf('CMP%04d', {LAST_CAMPAIGN} + row_number() over (order by run_date, request_id))
            as campaign_id,
        array_to_string(
            [upper(word[1]) || lower(word[2:]) for word in regexp_split_to_array(channel, '[_ ]')],
            ' ') || ' – ' || slogan[1:40] as campaign_name,
        run_date as added_on, * exclude (run_date, slogan)
    from campaign_feed"""

REGISTER_CAMPAIGNS = f"""
    select campaign_id, request_id, * exclude (campaign_id, request_id, added_on)
    from ({_REGISTERED})"""

DAILY_INCREMENT = f"""with {attribution_and_pricing_ctes(_REGISTERED)}
    select *, ({_LAST_SESSION} + sum(sessions) over (order by run_date))::bigint as last_session_no,
        ({_LAST_ORDER} + sum(orders) over (order by run_date))::bigint as last_order_no
    from (
        select run_date, count(request_id) as new_campaigns, count(visit_id) as sessions,
            count(*) filter (converted) as conversions, avg(converted::int) as cvr,
            count(revenue) as orders, coalesce(sum(revenue), 0)::double as revenue_usd
        from (
            from journeys
            union all by name select run_date, request_id from campaign_feed
            union all by name select run_date from visit_feed)
        group by all)"""

DAILY_INCREMENT_RESTART = f"""with {attribution_and_pricing_ctes()}
    select printf('ORD%07d', {_LAST_ORDER} + row_number() over (order by session_no)) as order_id,
        session_id, visit_id, run_date, channel, session_date as order_date, product, quantity
    from priced join ({ALLOCATE_IDS}) using (visit_id, run_date)"""

DASHBOARD_REFRESH = " union all by name ".join(
    f"select '{name}' as view_name, count(*) as row_count, "
    + ", ".join(
        f"coalesce(sum({m}::decimal(18,2)), 0)::{'double' if 'usd' in m else 'bigint'} as {m}"
        for m in measures.split()
    )
    + f" from ({view})"
    for name, view, measures in [
        (
            "channel_daily",
            reports.CHANNEL_DAILY,
            "sessions orders revenue_usd spend_usd",
        ),
        ("discount_elasticity", reports.DISCOUNT_ELASTICITY, "sessions"),
        (
            "campaign_roas",
            reports.CAMPAIGN_ROAS,
            "sessions orders revenue_usd spend_usd",
        ),
        (
            "product_discount_summary",
            reports.PRODUCT_DISCOUNT_SUMMARY,
            "orders revenue_usd",
        ),
    ]
)

REFRESH_DAYS = """
    with facts as (
        select *, coalesce(order_date, session_ts::date) as report_date
        from (from web_sessions union all by name from web_orders))
    select report_date, channel, count(converted) as sessions,
        count(*) filter (converted) as conversions, avg(converted::int) as cvr,
        count(order_id) as orders,
        coalesce(sum(revenue_usd::decimal(18,2)), 0)::double as revenue_usd,
        report_date in (
            select report_date from facts where loaded_on = (select max(loaded_on) from facts))
            as refreshed
    from facts group by report_date, channel"""

CAMPAIGN_TOTALS_UPSERT = """
    select campaign_id, count(*) as orders, sum(revenue_usd::decimal(18,2))::double as revenue_usd,
        coalesce(sum(gross_margin_usd::decimal(18,2)), 0)::double as gross_margin_usd,
        min(order_date) as first_order_date, max(order_date) as last_order_date,
        count(distinct date_trunc('month', loaded_on)) as batches
    from (select distinct * from web_orders where campaign_id is not null) group by all"""

MULTI_TOUCH_ATTRIBUTION = f"""with {reports.JOURNEY_STEPS},
    touches as (
        select revenue_usd, coalesce(t.channel, o.channel) as channel,
            if(t.channel is null, o.campaign_id, t.campaign_id) as campaign_id,
            count(*) over sale as n, row_number() over (sale order by t.step) as i,
            coalesce(0.5 ** (epoch(e.session_ts - t.session_ts) / 3600 / 168), 1) as weight,
            sum(weight) over sale as weights
        from (select distinct * from web_orders) o
        left join steps e using (session_id)
        left join steps t on t.journey = e.journey and t.step <= e.step
        window sale as (partition by order_id))
    select model, channel, campaign_id, sum(share) as credited_orders,
        sum(share * revenue_usd) as credited_revenue_usd
    from (
        select *,
            unnest(['first_touch', 'last_touch', 'linear', 'time_decay', 'position']) as model,
            unnest([(i = 1)::double, (i = n)::double, 1 / n, weight / weights,
                case when n < 3 then 1 / n when i in (1, n) then 0.4 else 0.2 / (n - 2) end])
                as share
        from touches)
    group by all"""
