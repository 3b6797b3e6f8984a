"""Reference DuckDB SQL for the data quality checks, used by tests to compute expected results."""

from clickledger.sources.sql import VALIDATED_LINES_CTES

_PAID = "('paid_search', 'email', 'paid_social')"
_IS_TIER = "discount_pct in (0, 0.05, 0.1, 0.15, 0.2, 0.25)"

ID_HIGH_WATER = " union all ".join(
    f"""select '{table}' as source_table, count(*) as row_count,
        coalesce(max(try_cast(regexp_extract({key}, '^{prefix}([0-9]+)$', 1) as bigint)), 0)
            as high_water,
        printf('{prefix}%0{width}d', high_water + 1) as next_id
    from {table}"""
    for table, key, prefix, width in [
        ("campaigns", "campaign_id", "CMP", 4),
        ("web_sessions", "session_id", "S", 7),
        ("web_orders", "order_id", "ORD", 7),
    ]
)

DUPLICATE_KEYS = """
    select source_table, key_value, count(*) as occurrences, loaded_on
    from (
        select 'web_sessions' as source_table, session_id as key_value, loaded_on from web_sessions
        union all select 'web_orders', order_id, loaded_on from web_orders)
    group by all having count(*) > 1"""

FK_ORPHANS = " union all ".join(
    f"""select '{link}' as link_name, {key} as missing_key, count(*) as orphan_rows,
        min(loaded_on) as first_loaded_on
    from {children} anti join {parents} using ({key}) where {key} is not null group by all"""
    for link, children, parents, key in [
        ("session_campaign", "web_sessions", "campaigns", "campaign_id"),
        ("order_campaign", "web_orders", "campaigns", "campaign_id"),
        ("order_session", "web_orders", "web_sessions", "session_id"),
    ]
)

CONVERSION_ORDER_GAPS = """
    select session_id,
        case when converted is null then 'unknown_session'
            when not converted and order_count > 0 then 'not_converted'
            when converted and order_count = 0 then 'missing_order'
            when converted and order_count > 1 then 'multiple_orders' end as problem,
        session_date, order_count, revenue_usd
    from (
        select session_id, converted, session_ts::date as session_date,
            count(order_id) as order_count,
            coalesce(sum(revenue_usd::decimal(18,2)), 0)::double as revenue_usd
        from (select distinct * from web_sessions)
        full join (select distinct * from web_orders) using (session_id) group by all)
    where problem is not null"""

ID_SEQUENCE_GAPS = """
    select number + 1 as gap_start, following - 1 as gap_end, following - number - 1 as missing
    from (
        select number, lead(number) over (order by number) as following
        from (
            select try_cast(regexp_extract(session_id, '^S([0-9]+)$', 1) as bigint) as number
            from web_sessions))
    where following - number > 1"""

REQUIRED_NULLS = f"""with {VALIDATED_LINES_CTES},
    required (dataset, fields, field_name, field_no) as (
        select 'campaigns', 8,
            unnest(['campaign_id', 'channel', 'start_date', 'end_date', 'discount_pct']),
            unnest([1, 2, 4, 5, 6])
        union all
        select 'sessions', 10,
            unnest(['session_id', 'timestamp', 'channel', 'discount_pct', 'converted']),
            unnest([1, 2, 3, 5, 6])
        union all
        select 'orders', 13,
            unnest(['order_id', 'session_id', 'channel', 'order_date', 'product', 'base_price_usd',
                'discount_pct', 'final_price_usd', 'quantity', 'revenue_usd']),
            unnest([1, 2, 3, 5, 6, 8, 9, 10, 11, 12]))
    select r.dataset, field_name, count(line_id) as lines_checked,
        count(line_id) - count(f[field_no]) as empty_values
    from required r left join split_lines l on l.dataset = r.dataset and len(f) = fields
    group by all"""

_DOMAIN_RULES = {
    "campaigns": {
        "campaign_channel": f"channel in {_PAID}",
        "campaign_discount": _IS_TIER,
        "campaign_window": "end_date >= start_date",
    },
    "web_sessions": {
        "session_channel": "channel in (select channel from channels)",
        "session_discount": _IS_TIER,
        "session_device": "device in ('desktop', 'mobile', 'tablet')",
        "session_country": "country in ('KE','NG','ZA','GH','US','GB','IN','CA','AU','DE')",
    },
    "web_orders": {
        "order_channel": "channel in (select channel from channels)",
        "order_product": "product in (select product from products)",
        "order_category": "category = (select category from products where product = t.product)",
        "order_discount": _IS_TIER,
        "order_price": "final_price_usd > 0",
        "order_quantity": "quantity between 1 and 3",
    },
}

DOMAIN_VIOLATIONS = " union all ".join(
    f"""select '{name}' as rule_name, count(holds) as rows_checked,
        count(*) filter (not holds) as violations
    from (select {rule} as holds from {table} t)"""
    for table, rules in _DOMAIN_RULES.items()
    for name, rule in rules.items()
)

ORDER_RECONCILE = """
    select distinct order_id, o.session_id,
        final_price_usd::decimal(18,2)
            != round(base_price_usd::decimal(18,2) * (1 - o.discount_pct::decimal(6,2)), 2)
            as bad_price,
        revenue_usd::decimal(18,2) != final_price_usd::decimal(18,2) * quantity as bad_revenue,
        s.session_id is not null and o.channel != s.channel as bad_channel,
        s.session_id is not null and o.campaign_id is distinct from s.campaign_id as bad_campaign,
        s.session_id is not null and o.discount_pct != s.discount_pct as bad_discount,
        s.session_id is not null and order_date != session_ts::date as bad_date
    from web_orders o
    left join (select distinct * from web_sessions) s on s.session_id = o.session_id
    where bad_price or bad_revenue or bad_channel or bad_campaign or bad_discount or bad_date"""

ATTRIBUTION_VIOLATIONS = f"""
    from (
        select distinct session_id, s.channel, s.campaign_id,
            case when s.campaign_id is not null then
                case when s.channel not in {_PAID} then 'unpaid_with_campaign'
                    when c.campaign_id is null then 'unknown_campaign'
                    when c.channel != s.channel then 'wrong_channel'
                    when session_ts::date not between start_date and end_date then 'outside_window'
                    when c.discount_pct != s.discount_pct then 'wrong_discount' end
            when s.discount_pct != 0 then 'discount_without_campaign'
            when s.channel in {_PAID} and exists (
                from campaigns live where live.channel = s.channel
                    and s.session_ts::date between live.start_date and live.end_date)
                then 'missed_campaign' end as problem
        from web_sessions s left join campaigns c on c.campaign_id = s.campaign_id)
    where problem is not null"""

MARGIN_RATE_BOUNDS = """
    select product, count(*) as orders, count(margin) as measured,
        min(margin::double / revenue_usd) as min_rate,
        max(margin::double / revenue_usd) as max_rate,
        count(*) filter (margin < 0.55 * revenue - 0.005) as below_band,
        count(*) filter (margin > 0.75 * revenue + 0.005) as above_band
    from (
        select *, revenue_usd::decimal(18,2) as revenue,
            if(revenue_usd > 0, gross_margin_usd::decimal(18,2), null) as margin
        from web_orders)
    group by all"""

DAILY_SUMMARY = """
    select loaded_on, count(converted) as sessions, count(*) filter (converted) as conversions,
        avg(converted::int) as cvr, count(order_id) as orders,
        coalesce(sum(revenue_usd::decimal(18,2)), 0)::double as revenue_usd,
        min(session_ts)::date as first_session_date, max(session_ts)::date as last_session_date,
        conversions > 0 and orders = 0 as torn
    from (from web_sessions union all by name from web_orders) group by loaded_on"""

LATE_ARRIVAL_PROFILE = """
    select lag_days, sessions, orders, revenue::double as revenue_usd,
        sum(sessions) over (order by lag_days) / nullif(sum(sessions) over (), 0)
            as session_share_by_then,
        (sum(revenue) over (order by lag_days))::double / nullif(sum(revenue) over (), 0)::double
            as revenue_share_by_then
    from (
        select (loaded_on - coalesce(order_date, session_ts::date))::int as lag_days,
            count(converted) as sessions, count(order_id) as orders,
            coalesce(sum(revenue_usd::decimal(18,2)), 0) as revenue
        from (from web_sessions union all by name from web_orders) group by all)"""

HEALTH_REPORT = " union all ".join(
    f"""select '{name}' as check_name, coalesce(sum({count_expr}), 0)::bigint as findings,
        '{unit}' as unit, findings = 0 as passed
    from ({query})"""
    for name, unit, query, count_expr in [
        ("duplicate_keys", "ids", DUPLICATE_KEYS, "1"),
        ("fk_orphans", "rows", FK_ORPHANS, "orphan_rows"),
        ("conversion_order_gaps", "sessions", CONVERSION_ORDER_GAPS, "1"),
        ("id_sequence_gaps", "ids", ID_SEQUENCE_GAPS, "missing"),
        ("domain_violations", "values", DOMAIN_VIOLATIONS, "violations"),
        ("order_reconcile", "orders", ORDER_RECONCILE, "1"),
        ("attribution_violations", "sessions", ATTRIBUTION_VIOLATIONS, "1"),
        ("margin_rate_bounds", "orders", MARGIN_RATE_BOUNDS, "below_band + above_band"),
        ("daily_summary", "runs", DAILY_SUMMARY, "torn::int"),
    ]
)
