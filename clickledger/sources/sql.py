"""Reusable DuckDB SQL CTEs that parse and validate the CSV export format."""


def _type_check_sql(position: int, data_type: str) -> str:
    pattern = {
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
        "boolean": "(?i)true|false",
        "bigint": r"-?\d+",
        "double": r"-?(\d+\.?\d*|\.\d+)",
    }[data_type]
    cast_sql = f"try_cast(f[{position}] as {data_type})"
    in_range_sql = (
        f"coalesce(isfinite({cast_sql}), false)"
        if data_type == "double"
        else f"{cast_sql} is not null"
    )
    return f"(f[{position}] is null or regexp_full_match(f[{position}], '{pattern}') and {in_range_sql})"


def _validation_ctes(dataset: str, schema: str) -> str:
    """Build the ``<dataset>_lines`` and ``good_<dataset>`` CTEs; ``!`` marks required fields."""
    fields = [(n, *field.split()) for n, field in enumerate(schema.split(","), start=1)]
    non_text_fields = [
        (n, data_type) for n, _, data_type in fields if data_type != "text"
    ]
    bad_type_cases = " ".join(
        f"when not {_type_check_sql(n, data_type)} then {n}"
        for n, data_type in non_text_fields
    )
    missing_cases = " ".join(
        f"when f[{n}] is null then {n}" for n, name, _ in fields if "!" in name
    )
    casts_sql = ", ".join(
        f"try_cast(f[{n}] as {data_type}) as {name.strip('!')}"
        for n, name, data_type in fields
    )
    return f"""
    {dataset}_lines as (
        select *, case {bad_type_cases} end as mistyped, case {missing_cases} end as missing,
            case when len(f) != {len(fields)} then 'field_count'
                when mistyped is not null then 'bad_type'
                when missing is not null then 'missing_required' end as reason,
            case when reason != 'field_count' then coalesce(mistyped, missing) end as field_no
        from split_lines where dataset = '{dataset}'),
    good_{dataset} as (
        select line_id, file_name, {casts_sql} from {dataset}_lines where reason is null)"""


_DATASET_SCHEMAS = {
    "campaigns": """campaign_id! text, channel! text, campaign_name text, start_date! date,
        end_date! date, discount_pct! double, budget_usd double, cpc_usd double""",
    "sessions": """session_id! text, session_ts! timestamp, channel! text, campaign_id text,
        discount_pct! double, converted! boolean, session_duration_s bigint, pages_viewed bigint,
        device text, country text""",
    "orders": """order_id! text, session_id! text, channel! text, campaign_id text,
        order_date! date, product! text, category text, base_price_usd! double,
        discount_pct! double, final_price_usd! double, quantity! bigint, revenue_usd! double,
        gross_margin_usd double""",
}

_SPLIT_LINES_CTE = r"""
    split_lines as (
        select *, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
        ) as f
        from export_lines where line_no > 1)"""

VALIDATED_LINES_CTES = f"""{_SPLIT_LINES_CTE},
    {",".join(_validation_ctes(dataset, schema) for dataset, schema in _DATASET_SCHEMAS.items())},
    checked_lines as (
        from campaigns_lines union all from sessions_lines union all from orders_lines)"""
