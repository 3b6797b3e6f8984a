"""Reference DuckDB SQL for each exact report. The tests validate the reports against it."""

_PAID = "('paid_search', 'email', 'paid_social')"

_TABLES = """
    s as (select *, session_ts::date as session_date from web_sessions),
    o as (
        select *, revenue_usd::decimal(18,2) as revenue, gross_margin_usd::decimal(18,2) as margin
        from web_orders),
    c as (
        select *, budget_usd::decimal(18,2) as budget, cpc_usd::decimal(18,2) as cpc,
            end_date - start_date + 1 as length
        from campaigns),
    calendar as (
        select unnest(generate_series(min(session_date), max(session_date), interval 1 day))::date
            as report_date
        from s),
    campaign_days as (
        select channel, start_date + age::int as report_date,
            floor(cents / length)::bigint + (age < (cents % length + length) % length)::int as cents
        from (
            select *, (budget * 100)::bigint as cents, unnest(range(length)) as age
            from c where budget is not null)),
    days as (
        select report_date, channel, coalesce(sessions, 0) as sessions,
            coalesce(conversions, 0) as conversions, coalesce(orders, 0) as orders,
            coalesce(revenue, 0) as revenue, coalesce(spend, 0) as spend
        from (
            select session_date as report_date, channel, count(*) as sessions,
                count(*) filter (converted) as conversions
            from s group by all)
        full join (
            select order_date as report_date, channel, count(*) as orders, sum(revenue) as revenue
            from o group by all) using (report_date, channel)
        full join (
            select report_date, channel, sum(cents * 0.01) as spend from campaign_days group by all)
            using (report_date, channel)),
    tier_counts as (
        select channel, discount_pct, count(*) as sessions,
            count(*) filter (converted) as conversions, conversions / sessions as cvr
        from s group by channel, discount_pct),
    tiers as (
        select t.*, b.sessions as base_sessions, b.conversions as base_conversions,
            b.cvr as base_cvr, t.cvr / nullif(b.cvr, 0) - 1 as cvr_lift,
            cvr_lift / nullif(-t.discount_pct, 0) as implied_elasticity
        from tier_counts t left join tier_counts b on b.channel = t.channel and b.discount_pct = 0),
    results as (
        select c.*, coalesce(sessions, 0) as sessions, coalesce(orders, 0) as orders,
            coalesce(revenue, 0) as revenue, coalesce(margin, 0) as margin
        from c
        left join (select campaign_id, count(*) as sessions from s group by all) using (campaign_id)
        left join (
            select campaign_id, count(*) as orders, sum(revenue) as revenue, sum(margin) as margin
            from o group by all) using (campaign_id))"""

_LIFT = "if(discount_pct > 0, 1 - elasticity * discount_pct, 1)"
_PLANNED_CVR = f"least(0.95, greatest(0.005, base_cvr * {_LIFT}))"

CHANNEL_DAILY = f"""with {_TABLES}
    select report_date, channel, sessions, conversions, conversions / nullif(sessions, 0) as cvr,
        orders, revenue::double as revenue_usd, spend::double as spend_usd,
        revenue_usd / nullif(spend_usd, 0) as roas
    from days"""

DISCOUNT_ELASTICITY = f"""with {_TABLES}
    select * exclude (base_sessions, base_conversions) from tiers"""

CAMPAIGN_ROAS = f"""with {_TABLES}
    select campaign_id, channel, campaign_name, discount_pct, sessions, orders,
        revenue::double as revenue_usd, margin::double as gross_margin_usd, budget_usd as spend_usd,
        revenue_usd / nullif(budget_usd, 0) as roas,
        (margin - budget)::double / nullif(budget_usd, 0) as roi,
        budget_usd / nullif(orders, 0) as cost_per_order
    from results"""

PRODUCT_DISCOUNT_SUMMARY = f"""with {_TABLES}
    select product, discount_pct, count(*) as orders, sum(quantity)::bigint as units,
        sum(revenue)::double as revenue_usd, coalesce(sum(margin), 0)::double as gross_margin_usd,
        coalesce(sum(margin), 0)::double / nullif(sum(revenue), 0)::double as margin_rate,
        sum((base_price_usd::decimal(18,2) - final_price_usd::decimal(18,2)) * quantity)::double
            as discount_given_usd
    from o group by product, discount_pct"""

OVERALL_KPIS = f"""with {_TABLES}
    select (select count(*) from c) as campaigns, sessions, conversions,
        conversions / nullif(sessions, 0) as cvr, orders, revenue_usd,
        printf('%.2f%%', round_even(10000 * conversions / nullif(sessions, 0), 0) / 100)
            as cvr_text,
        printf('$%,d', round_even(revenue_usd, 0)::bigint) as revenue_text
    from (select count(*) as sessions, count(*) filter (converted) as conversions from s)
    positional join (
        select count(*) as orders, coalesce(sum(revenue), 0)::double as revenue_usd from o)"""

CHANNEL_BREAKDOWN = """
    select *, (row_number() over (order by cvr desc, channel))::int as cvr_rank
    from (
        select channel, count(*) as sessions, count(*) filter (converted) as conversions,
            conversions / sessions as cvr
        from web_sessions group by channel)"""

CHANNEL_MONTH_ROLLUP = f"""with {_TABLES}
    select month_start, channel, coalesce(sum(sessions), 0)::bigint as sessions,
        coalesce(sum(conversions), 0)::bigint as conversions,
        sum(conversions) / nullif(sum(sessions), 0) as cvr,
        coalesce(sum(orders), 0)::bigint as orders,
        coalesce(sum(revenue), 0)::double as revenue_usd,
        coalesce(sum(spend), 0)::double as spend_usd, revenue_usd / nullif(spend_usd, 0) as roas
    from (select *, date_trunc('month', report_date)::date as month_start from days)
    group by cube (month_start, channel)"""

CHANNEL_ROLLING_ROAS = f"""with {_TABLES},
    grid as (
        select channel, unnest((select list(report_date) from calendar)) as report_date
        from (select distinct channel from s)),
    trailing_days as (
        select g.*, g.report_date - d.report_date < 7 as recent,
            sessions, conversions, revenue, spend
        from grid g left join days d
            on d.channel = g.channel and d.report_date between g.report_date - 13 and g.report_date)
    select channel, report_date, coalesce(sum(sessions) filter (recent), 0)::bigint as sessions_7d,
        sum(conversions) filter (recent) / nullif(sessions_7d, 0) as cvr_7d,
        coalesce(sum(revenue) filter (recent), 0)::double as revenue_7d_usd,
        coalesce(sum(spend) filter (recent), 0)::double as spend_7d_usd,
        revenue_7d_usd / nullif(spend_7d_usd, 0) as roas_7d,
        revenue_7d_usd / nullif(sum(revenue) filter (not recent), 0)::double as revenue_ratio
    from trailing_days group by channel, report_date"""

TRAFFIC_HEATMAP = """
    select *, conversions / sessions as cvr,
        sessions / sum(sessions) over (partition by channel) as channel_share
    from (
        select channel, isodow(session_ts)::int as iso_weekday,
            hour(session_ts)::int as hour_of_day,
            count(*) as sessions, count(*) filter (converted) as conversions
        from web_sessions group by all)"""

CVR_ANOMALIES = f"""with {_TABLES}
    select *,
        (conversions / sessions - baseline_cvr)
            / nullif(sqrt(baseline_cvr * (1 - baseline_cvr) / sessions), 0) as z_score,
        coalesce(abs(z_score) > 3.29, false) as is_anomaly
    from (
        select channel, report_date, sessions, conversions,
            (select sum(e.conversions) / nullif(sum(e.sessions), 0) from days e
                where e.channel = d.channel and d.report_date - e.report_date between 1 and 28)
                as baseline_cvr
        from days d where sessions > 0)"""

SPEND_DAILY = f"""with {_TABLES}
    select channel, report_date as spend_date, count(*) as campaigns,
        sum(cents)::bigint as spend_cents
    from campaign_days group by all"""

SPEND_BY_CLICK = f"""with {_TABLES}
    select s.channel, session_date as spend_date, count(*) as click_count,
        count(*) - count(cpc) as unpriced_clicks, coalesce(sum(cpc), 0)::double as spend_usd,
        avg(cpc)::double as avg_cpc_usd
    from s join c using (campaign_id) group by all"""

CHANNEL_DAILY_BY_CLICK = f"""
    select d.* exclude (spend_usd, roas), coalesce(k.spend_usd, 0) as spend_usd,
        revenue_usd / nullif(k.spend_usd, 0) as roas
    from ({CHANNEL_DAILY}) d
    left join ({SPEND_BY_CLICK}) k on k.channel = d.channel and spend_date = report_date
    where sessions + orders > 0"""

ATTRIBUTE_SESSIONS = f"""with {_TABLES},
    offers as (
        select v.*, c.campaign_id as offer, coalesce(c.discount_pct, 0) as offered_pct,
            coalesce(try_cast(regexp_extract(session_id, '^S([0-9]+)$', 1) as bigint), 0)
                % count(*) over visit + 1 = row_number() over (visit order by c.campaign_id)
                as drawn
        from (select distinct * from s) v
        left join (from c where channel in {_PAID}) c
            on c.channel = v.channel and session_date between start_date and end_date
        window visit as (partition by session_id))
    select distinct on (session_id) session_id, session_date, channel, offer as campaign_id,
        offered_pct as discount_pct,
        offer is distinct from offers.campaign_id or offered_pct != offers.discount_pct as corrected
    from offers order by coalesce(offer = offers.campaign_id, false) desc, drawn desc"""

LIVE_CAMPAIGNS_ON = f"""with {_TABLES}
    select report_date, campaign_id, channel, campaign_name, discount_pct,
        (end_date - report_date)::int as days_left, sessions as click_count,
        (budget - sessions * cpc)::double as budget_left_usd
    from (select *, (select max(session_date) from s) as report_date from results)
    where report_date between start_date and end_date"""

SESSION_ORDER_JOIN = """
    select s.session_id, order_id, session_ts, s.channel, s.campaign_id, campaign_name, converted,
        device, product, quantity, revenue_usd
    from (select distinct * from web_sessions) s
    left join (select distinct * from web_orders) o on o.session_id = s.session_id
    left join campaigns c on c.campaign_id = s.campaign_id"""

SEGMENT_CUBE = f"""with {_TABLES}
    select grouping(channel, device, country)::int as rolled_up, channel, device, country,
        count(*) as sessions, count(*) filter (converted) as conversions,
        conversions / sessions as cvr, coalesce(sum(revenue), 0)::double as revenue_usd,
        revenue_usd / sessions as revenue_per_session
    from (select distinct * from s)
    left join (
        select session_id, sum(revenue) as revenue from (select distinct * from o) group by all)
        using (session_id)
    group by cube (channel, device, country) having count(*) > 0"""

_PAID_DAYS = f"""{_TABLES},
    paid_days as (
        select g.*, live.*, traffic.*
        from (select unnest([{_PAID[1:-1]}]) as channel, report_date from calendar) g,
        lateral (
            select count(*) as live_campaigns, max(discount_pct) as max_discount_pct from c
            where c.channel = g.channel and g.report_date between start_date and end_date) live,
        lateral (
            select count(*) as sessions, count(campaign_id) as attributed,
                count(*) filter (converted) as conversions
            from s where s.channel = g.channel and session_date = g.report_date) traffic)"""

CAMPAIGN_COVERAGE = f"""with {_PAID_DAYS}
    select * exclude (conversions), attributed / nullif(sessions, 0) as attributed_share
    from paid_days"""

CAMPAIGN_FREE_PERIODS = f"""with {_PAID_DAYS}
    select channel, min(report_date) as gap_start, max(report_date) as gap_end,
        count(*)::int as gap_days, sum(sessions)::bigint as sessions,
        sum(conversions)::bigint as conversions
    from (
        select *, sum(live_campaigns) over (partition by channel order by report_date) as stretch
        from paid_days)
    where live_campaigns = 0 group by channel, stretch"""

CAMPAIGN_OVERLAP = f"""with {_TABLES},
    live as (
        select campaign_id, count(*) over (partition by channel, start_date + age::int) as live
        from (select *, unnest(range(length)) as age from c)),
    rivalry as (
        select a.campaign_id, a.channel, count(*) - 1 as rivals,
            count(*) filter (b.discount_pct > a.discount_pct) as deeper_rivals
        from c a join c b
            on a.channel = b.channel and a.start_date <= b.end_date and b.start_date <= a.end_date
        where a.length > 0 and b.length > 0 group by all)
    from rivalry join (
        select campaign_id, max(live) as peak_live, count(*) filter (live = 1) as solo_days
        from live group by all) using (campaign_id)"""

FRACTIONAL_CREDIT = f"""with {_TABLES}
    select campaign_id, channel, coalesce(sum(sessions / sharers), 0) as credited_sessions,
        coalesce(sum(conversions / sharers), 0) as credited_conversions,
        coalesce(sum(orders / sharers), 0) as credited_orders,
        coalesce(sum(revenue::double / sharers), 0) as credited_revenue_usd
    from (
        select campaign_id, c.channel, sessions, conversions, orders, revenue,
            count(*) over (partition by c.channel, report_date) as sharers
        from c left join days d on d.channel = c.channel and d.channel in {_PAID}
            and report_date between start_date and end_date)
    group by all"""

ATTRIBUTION_COMPARISON = f"""
    select campaign_id, channel, sessions, credited_sessions as fractional_sessions, revenue_usd,
        credited_revenue_usd as fractional_revenue_usd, roas,
        credited_revenue_usd / nullif(spend_usd, 0) as fractional_roas
    from ({CAMPAIGN_ROAS}) join ({FRACTIONAL_CREDIT}) using (campaign_id, channel)"""

CAMPAIGN_BUDGET_PACING = f"""with {_TABLES}
    select campaign_id, report_date, click_count, (so_far * cpc)::double as spend_to_date_usd,
        budget_usd * least(length, greatest(0, report_date - start_date + 1)) / length
            as planned_to_date_usd,
        spend_to_date_usd / nullif(planned_to_date_usd, 0) as pace,
        so_far * cpc > budget as over_budget
    from (
        select campaign_id, session_date as report_date, count(*) as click_count,
            (sum(count(*)) over (partition by campaign_id order by session_date))::bigint as so_far
        from s group by campaign_id, session_date)
    join c using (campaign_id) where budget > 0 and cpc is not null and length > 0"""

TOP_CAMPAIGNS = f"""with {_TABLES}
    select channel, month_start,
        (row_number() over (league order by revenue desc, campaign_id))::int as revenue_rank,
        campaign_id, campaign_name, orders, revenue::double as revenue_usd,
        revenue::double / nullif(sum(revenue) over league, 0)::double as revenue_share
    from (
        select c.channel, date_trunc('month', order_date)::date as month_start, campaign_id,
            campaign_name, count(*) as orders, sum(revenue) as revenue
        from o join c using (campaign_id) group by all)
    window league as (partition by channel, month_start)
    qualify revenue_rank <= 5"""

CAMPAIGN_PAYBACK = f"""with {_TABLES},
    earned as (
        select campaign_id, order_date,
            sum(margin) over (partition by campaign_id order by order_date) as so_far
        from o)
    select * exclude (start_date), (payback_date - start_date)::int as days_to_payback
    from (
        select campaign_id, budget_usd, margin::double as gross_margin_usd, start_date,
            (select min(order_date) from earned e
                where e.campaign_id = r.campaign_id and so_far >= budget) as payback_date
        from results r where budget > 0)"""

CAMPAIGN_INCREMENTAL_MARGIN = f"""with {_TABLES},
    baselines as (
        select channel, coalesce(margin, 0)::double / sessions as baseline
        from (select channel, count(*) as sessions from s where campaign_id is null group by all)
        left join (
            select channel, sum(margin) as margin from o where campaign_id is null group by all)
            using (channel))
    select campaign_id, channel, sessions, margin::double as gross_margin_usd,
        sessions * baseline as baseline_margin_usd,
        gross_margin_usd - baseline_margin_usd as incremental_margin_usd,
        (incremental_margin_usd - budget_usd) / nullif(budget_usd, 0) as incremental_roi
    from results left join baselines using (channel)"""

CAMPAIGN_REVENUE_CONCENTRATION = f"""with {_TABLES}
    select campaign_id, revenue::double as revenue_usd, row_number() over falling as revenue_rank,
        (sum(revenue) over falling)::double / nullif(sum(revenue) over (), 0)::double
            as cumulative_share,
        sum(revenue) over falling - revenue < 0.8 * nullif(sum(revenue) over (), 0) as in_top_80
    from results window falling as (order by revenue desc, campaign_id)"""

CAMPAIGN_AGE_CURVE = f"""with {_TABLES},
    ages as (
        select c.channel, (session_date - start_date)::int as age_days,
            count(distinct campaign_id) as campaigns, count(*) as sessions,
            count(*) filter (converted) as conversions, avg(converted::int) as cvr
        from s join c using (campaign_id)
        where session_date between start_date and end_date group by all)
    select a.*, a.cvr / nullif(b.cvr, 0) as cvr_index
    from ages a left join ages b on b.channel = a.channel and b.age_days = 0"""

# Integrate the normal tail with the midpoint rule, independently of the report's implementation.
DISCOUNT_LIFT_SIGNIFICANCE = f"""with {_TABLES}
    select channel, discount_pct, sessions, conversions,
        coalesce(base_sessions, 0) as base_sessions,
        coalesce(base_conversions, 0) as base_conversions, z_score,
        list_sum([exp(-pow(abs(z_score) + (step + 0.5) / 2000, 2) / 2) for step in range(16000)])
            / 2000 * sqrt(2 / pi()) as p_value,
        coalesce(abs(z_score) > 1.96, false) as significant
    from (
        select *, (conversions + base_conversions) / (sessions + base_sessions) as p,
            (cvr - base_cvr) / nullif(sqrt(p * (1 - p) * (1 / sessions + 1 / base_sessions)), 0)
                as z_score
        from tiers where discount_pct > 0)"""

DISCOUNT_BREAK_EVEN = f"""with {_TABLES},
    margins as (
        select channel, discount_pct, sessions, coalesce(margin, 0) as margin
        from tier_counts
        left join (select channel, discount_pct, sum(margin) as margin from o group by all)
            using (channel, discount_pct))
    select t.channel, t.discount_pct, t.sessions, t.margin::double as gross_margin_usd,
        t.margin::double / t.sessions as margin_per_session,
        b.margin::double / b.sessions as base_margin_per_session,
        t.margin * b.sessions > b.margin * t.sessions as pays_off,
        row_number() over (
            partition by t.channel
            order by (t.margin * 100)::bigint / t.sessions desc, t.discount_pct) = 1 as is_best
    from margins t left join margins b on b.channel = t.channel and b.discount_pct = 0"""

DISCOUNT_WHAT_IF = f"""
    select channel, discount_pct, sessions, {_PLANNED_CVR} as projected_cvr,
        sessions * projected_cvr as projected_conversions, list_value_usd,
        projected_conversions * list_value_usd * (1 - discount_pct) as projected_revenue_usd
    from (
        select *, unnest([0, 0.05, 0.1, 0.15, 0.2, 0.25])::double as discount_pct,
            (select count(*) from web_sessions s where s.channel = p.channel) as sessions,
            (select avg(base_price_usd * quantity) from web_orders o where o.channel = p.channel)
                as list_value_usd
        from channels p)"""

SEGMENT_ADJUSTED_LIFT = """
    select channel, count(distinct stratum) filter (usual is not null) as strata,
        count(usual) as discounted_sessions,
        count(usual) filter (converted) as discounted_conversions,
        fsum(usual) as expected_conversions,
        discounted_conversions / nullif(expected_conversions, 0) as lift_ratio,
        count(*) - count(usual) as unmatched_sessions
    from (
        select *, avg(converted::int) filter (discount_pct = 0) over (partition by stratum) as usual
        from (
            select *, (channel, date_trunc('month', session_ts), device, country) as stratum
            from web_sessions))
    where discount_pct > 0 group by channel having count(usual) > 0"""

REVENUE_BRIDGE = f"""with {_TABLES},
    sold as (
        select product, date_trunc('month', order_date)::date as month_start,
            sum(quantity) as units, (sum(revenue) * 100)::hugeint as cents
        from o group by all),
    months as (
        select generate_series(
            min(month_start) + interval 1 month, max(month_start), interval 1 month)
        from sold),
    pairs as (
        select g.*, coalesce(a.units, 0) as units, coalesce(a.cents, 0) as cents,
            coalesce(b.units, 0) as old_units, coalesce(b.cents, 0) as old_cents
        from (
            select product, unnest((from months))::date as month_start
            from (select distinct product from sold)) g
        left join sold a on a.product = g.product and a.month_start = g.month_start
        left join sold b
            on b.product = g.product and b.month_start = g.month_start - interval 1 month)
    select product, month_start, units::bigint as units, cents / 100 as revenue_usd,
        old_units::bigint as prior_units, old_cents / 100 as prior_revenue_usd,
        volume / 100 as volume_effect_usd, (cents - old_cents - volume) / 100 as price_effect_usd
    from (
        select *, if(old_units = 0, cents - old_cents,
            round((units - old_units) * old_cents / old_units)) as volume
        from pairs)"""

EXPECTED_CVR = f"""
    select distinct session_id, channel, discount_pct, if(base_cvr is null, null, {_LIFT}) as lift,
        if(base_cvr is null, null, {_PLANNED_CVR}) as expected_cvr
    from web_sessions left join channels using (channel)"""

CVR_GAP = f"""with {_TABLES}
    select channel, discount_pct, sessions, conversions, {_PLANNED_CVR} as expected_cvr,
        sessions * expected_cvr as expected_conversions,
        conversions / expected_conversions as observed_to_expected
    from tier_counts join channels using (channel)"""

MIX_DRIFT = """
    with seen as (
        select dimension, member, count(*) as observed
        from (
            select 'channel' as dimension, channel as member from web_sessions
            union all select 'device', device from web_sessions
            union all select 'country', country from web_sessions
            union all select 'quantity', quantity::text from web_orders)
        where member is not null group by all),
    planned as (
        select 'channel' as dimension, channel as member, planned_share as planned from channels
        union all
        select 'device', unnest(['desktop', 'mobile', 'tablet']), unnest([0.52, 0.38, 0.10])
        union all
        select 'country', unnest(['KE', 'NG', 'ZA', 'GH', 'US', 'GB', 'IN', 'CA', 'AU', 'DE']),
            unnest([0.20, 0.15, 0.12, 0.08, 0.12, 0.08, 0.07, 0.06, 0.06, 0.06])
        union all
        select 'quantity', unnest(['1', '2', '3']), unnest([0.75, 0.18, 0.07]))
    select dimension, member, coalesce(observed, 0) as observed,
        coalesce(observed, 0) / sum(observed) over (partition by dimension) as observed_share,
        coalesce(planned, 0) as planned_share, observed_share / nullif(planned, 0) as share_ratio
    from seen full join planned using (dimension, member)"""

ENGAGEMENT_PROFILE = """
    select channel, converted, count(*) as sessions,
        median(session_duration_s::double) as median_duration_s, avg(pages_viewed) as mean_pages,
        (coalesce(base_duration_s, 150) * if(converted, 1.6, 1))::double as planned_duration_s,
        coalesce(base_pages, 3) * if(converted, 1.4, 1) as planned_pages
    from web_sessions left join channels using (channel) group by all"""

ELASTICITY_RECOVERY = f"""with {_TABLES}
    select p.channel, count(discount_pct) as tiers,
        coalesce(sum(sessions), 0)::bigint as discounted_sessions,
        sum(sessions * implied_elasticity) / sum(sessions) as observed_elasticity,
        elasticity as planned_elasticity
    from channels p left join tiers t on t.channel = p.channel and discount_pct > 0 group by all"""

JOURNEY_STEPS = """
    steps as (
        select *, sum(opens::int) over (order by step) as journey
        from (
            select *, row_number() over in_order as step, lag(channel) over in_order as previous,
                not coalesce(visitor_id = lag(visitor_id) over in_order
                    and not lag(converted) over in_order
                    and session_ts <= lag(session_ts) over in_order + interval 720 hour,
                    false) as opens
            from (select distinct * from web_sessions) left join session_visitors using (session_id)
            window in_order as (order by visitor_id, session_ts, session_id)))"""

CONVERSION_PATHS = f"""with {JOURNEY_STEPS},
    sold as (
        select session_id, sum(revenue_usd::decimal(18,2)) as revenue
        from (select distinct * from web_orders) group by all)
    select path, count(*) as journeys, sum(n)::bigint as sessions,
        count(*) filter (converted) as conversions, avg(converted::int) as cvr,
        coalesce(sum(revenue), 0)::double as revenue_usd,
        median(took) filter (converted) as median_hours
    from (
        select string_agg(channel, ' > ' order by step) filter (opens or channel != previous)
                as path,
            count(*) as n, bool_or(converted) as converted, sum(revenue) as revenue,
            epoch(max(session_ts) - min(session_ts)) / 3600 as took
        from steps left join sold using (session_id) group by journey)
    group by all"""

CUSTOMER_COHORTS = """with
    sold as (
        select visitor_id, order_date, revenue_usd::decimal(18,2) as revenue,
            gross_margin_usd::decimal(18,2) as margin,
            date_trunc('month', first(order_date) over customer)::date as cohort_month,
            first(channel) over customer as channel,
            first(discount_pct) over customer > 0 as discounted
        from (select distinct * from web_orders) join session_visitors using (session_id)
        where visitor_id is not null
        window customer as (partition by visitor_id order by order_date, order_id)),
    months as (
        select *, datediff('month', cohort_month, order_date) as bought_in,
            unnest(range(datediff('month', cohort_month, last_day) + 1)) as month_no
        from sold, (select max(order_date) as last_day from web_orders))
    select cohort_month, channel, discounted, month_no::int as month_no,
        count(distinct visitor_id) as customers,
        count(distinct visitor_id) filter (bought_in = month_no) as buyers,
        count(*) filter (bought_in = month_no) as orders,
        coalesce(sum(revenue) filter (bought_in = month_no), 0)::double as revenue_usd,
        coalesce(sum(margin) filter (bought_in = month_no), 0)::double as gross_margin_usd,
        buyers / customers as retention,
        coalesce(sum(margin) filter (bought_in <= month_no), 0)::double / customers
            as margin_per_customer_usd
    from months group by cohort_month, channel, discounted, month_no"""
