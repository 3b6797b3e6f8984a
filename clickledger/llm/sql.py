"""Reference SQL for the corpus queries expressible in plain DuckDB, used to verify them in tests."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"""regexp_extract_all(
    {_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""with
    items as (select item_id, {_WORDS} as words, least(len(words), 10) as size from benchmark),
    windows as (
        select item_id, size, array_to_string(words[first : first + size - 1], ' ') as passage
        from (select *, unnest(range(1, len(words) - size + 2)) as first from items)
        where size > 0),
    texts as (select doc_id, {_WORDS} as words from documents),
    stretches as (
        select doc_id, first, list(word) over ahead as words
        from (select doc_id, unnest(words) as word, unnest(range(len(words))) as first from texts)
        window ahead as (
            partition by doc_id order by first rows between current row and 9 following)),
    hits as (
        select doc_id, item_id::varchar as item, unnest(range(first, first + size)) as word
        from stretches
        join (select distinct size from windows) on size <= len(words)
        join (select item_id, passage from windows) on passage = array_to_string(words[:size], ' '))
    select doc_id, any_value(len(words)) as n_words, count(distinct word) as n_hit,
        count(distinct item) as n_items,
        sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256,
        count(word) > 0 as contaminated
    from texts left join hits using (doc_id) group by doc_id"""

URL_VERDICTS = f"""with
    rules (site, prefix, verdict) as (values
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
    urls as (
        select page_id, {_LOWER.format("regexp_extract(address, '://([^/?#]*)', 1)")} as host,
            regexp_extract(address, '://[^/?#]*([^?#]*)', 1) as path
        from (select page_id, coalesce(url, '') as address from pages))
    select page_id, host, path, site || prefix as rule, coalesce(verdict, 'allow') as verdict
    from urls left join rules on ends_with('.' || host, '.' || site) and starts_with(path, prefix)
    qualify row_number() over (partition by page_id order by length(site || prefix) desc) = 1"""
