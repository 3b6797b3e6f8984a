"""Allow or block pages using host and path rules, without joining pages to rules.

Each page generates a few lookup keys, one per host suffix and path prefix that a rule could match.
A Bloom filter cascade built against the keys of all pages provides exact membership tests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.cascade import build_cascade, estimate_cascade_bytes
from clickledger.scratch import stage_as_parquet

ALLOW, BLOCK = "allow", "block"
CASCADE_BYTES = 32 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_case(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Build each valid rule's key (verdict, host, path) and shape (verdict, label count, path length)."""
    host = _lower_case(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike(r"^[^/]+\z")
        & path.rlike(r"^(/|\z)")
    )
    label_count = F.size(F.split(host, r"\."))
    shape = F.struct(
        "verdict", label_count.alias("labels"), F.length(path).alias("characters")
    )
    key = F.concat("verdict", F.lit(" "), host, path)
    return (
        rules.filter(is_valid).select(key.alias("key"), shape.alias("shape")).distinct()
    )


def _build_lookup_keys(shapes: list[tuple[str, int, int]]) -> Column:
    """Build a page's distinct lookup keys from the rule shapes."""
    field_types = ("string", "int", "int")
    verdicts, label_counts, path_lengths = (
        F.lit([shape[i] for shape in shapes]).cast(f"array<{field_type}>")
        for i, field_type in enumerate(field_types)
    )

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", "host", F.lit("."), -shape["1"]
        )
        return F.concat(shape["0"], F.lit(" "), host_suffix, F.left("path", shape["2"]))

    return F.array_distinct(
        F.transform(F.arrays_zip(verdicts, label_counts, path_lengths), build_key)
    )


def _precedence(key: Column) -> Column:
    rule = F.substring(key, F.instr(key, " ") + 1, F.length(key))
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        F.substring_index(key, " ", 1).alias("verdict"),
        rule.alias("rule"),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Classify ``pages`` (page_id, url) by ``rules`` (host, path, verdict ``allow`` or ``block``).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins, with ties going to the longer host and then to ``block``. Returns one row
    per input row, including duplicates: ``page_id``, ``host``, ``path``, ``rule`` (null if
    unmatched) and ``verdict`` (``default`` if unmatched). A URL that is null or lacks ``://`` has
    an empty host and path. A null rule path matches all paths. Rules without a host or a known
    verdict are ignored, as are other columns and pages with a null id. URLs may have any length.
    Empty input produces empty output.

    Each broadcast cascade is limited to roughly ``max_bytes``; larger rule sets are applied in
    multiple passes. ``pages`` must not change until the result is computed.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        _lower_case(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.array().cast("array<string>").alias("fitting"),
    )
    rule_keys = stage_as_parquet(_build_rule_keys(rules), "url-rules")
    # Safe to collect: shapes are pairs of small lengths, so there are few regardless of rule count.
    lookup_keys = _build_lookup_keys(
        sorted(rule_keys.select("shape.*").distinct().collect())
    )
    universe = parsed_urls.select(F.explode(lookup_keys).alias("key"))
    universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]

    num_passes = -(
        -estimate_cascade_bytes(rule_keys.count(), universe_size) // max_bytes
    )
    for pass_index in range(num_passes):
        shard = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        ).select("key")
        matches = F.concat(
            "fitting",
            build_cascade(shard, universe, universe_size).members(lookup_keys),
        )
        parsed_urls = (
            stage_as_parquet(parsed_urls, "judged-urls") if pass_index else parsed_urls
        ).withColumn("fitting", matches)
    best_match = F.array_max(F.transform("fitting", _precedence))
    return parsed_urls.withColumn("winner", best_match).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
