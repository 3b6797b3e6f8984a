"""DuckDB SQL reference implementations used by the tests to verify the closed-form models."""

ELASTICITY_REGRESSION = """
    select channel, count(*) as sessions, regr_intercept(outcome, discount_pct) as base_cvr,
        regr_slope(outcome, discount_pct) as slope,
        if(base_cvr > 0.000001, -slope / base_cvr, null) as elasticity,
        sqrt(greatest(0, regr_syy(outcome, discount_pct) - slope * regr_sxy(outcome, discount_pct))
            / (sessions - 2) / regr_sxx(outcome, discount_pct)) as slope_stderr
    from (select *, converted::int as outcome from web_sessions)
    group by channel having count(*) >= 3 and count(distinct discount_pct) >= 2"""

BEST_DISCOUNT = f"""
    select *, margin_per_session - first(margin_per_session) over rising as gain_per_session,
        row_number() over best_first = 1 as is_best
    from (
        select channel, discount_pct,
            least(1, greatest(0, base_cvr + slope * discount_pct)) as fitted_cvr,
            fitted_cvr * list_value * (1 - discount_pct) * margin_rate as margin_per_session
        from (
            select *, unnest([0, 0.05, 0.1, 0.15, 0.2, 0.25])::double as discount_pct
            from ({ELASTICITY_REGRESSION})
            where channel in ('paid_search', 'email', 'paid_social'))
        join (
            select channel, avg(base_price_usd * quantity) as list_value,
                coalesce(sum(gross_margin_usd), 0) / sum(revenue_usd) as margin_rate
            from web_orders group by all having sum(revenue_usd::decimal(18,2)) > 0)
            using (channel))
    window rising as (partition by channel order by discount_pct),
        best_first as (
            partition by channel order by round(margin_per_session, 9) desc, discount_pct)"""

PRODUCT_ELASTICITY = """
    select product, sum(if(discount_pct = 0, quantity, 0))::bigint as undiscounted_units,
        sum(if(discount_pct > 0, quantity, 0))::bigint as discounted_units,
        sum(if(discount_pct = 0, quantity, 0) * ratio) as expected_units,
        (expected_units - discounted_units)
            / nullif(sum(if(discount_pct = 0, quantity, 0) * ratio * mean_discount), 0)
            as elasticity
    from web_orders join (
        select channel, count_if(discount_pct > 0) / count_if(discount_pct = 0) as ratio,
            avg(discount_pct) filter (discount_pct > 0) as mean_discount
        from web_sessions group by all
        having bool_or(discount_pct = 0) and bool_or(discount_pct > 0)) using (channel)
    group by product"""
