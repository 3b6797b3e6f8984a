"""Detect secrets by correlating credential parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns match
secrets and identifiers that are recognizable by format alone. Weak matches, such as a short
password, username or host, are reported only when a complementary part appears in the same scope
(a paragraph or a config file section).

Texts are scanned once and never shuffled; the scan emits match lengths rather than matched text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.spans import TEXT_KEY, text_hash
from clickledger.llm.tables import select_texts
from clickledger.scratch import stage_as_parquet

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


class CredentialPattern(NamedTuple):
    """A regex for one role. Its leftmost, non-overlapping matches are validated against ``check``.

    ``needs`` is a prefilter: every match contains one of these substrings, so texts with none of
    them are skipped.
    """

    name: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ("",)
    check: str = ""


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_NAMED_SECRET = "(?i)(?:password|passwd|secret|token|api_?key)"
_SERVICE = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?"
)

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"{_NAMED_SECRET}{_ASSIGNMENT}{_VALUE}+",
        _ASSIGNMENT_OPERATORS,
        rf"^\w+{_ASSIGNMENT}{_VALUE}{{12}}",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", ("AKIA",)),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT}[\w.@+-]{{3,}}",
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?:{_NAMED_SECRET}|pwd){_ASSIGNMENT}[^\s"',;]{{4,}}""",
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url_password", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", ("://",)
    ),
    CredentialPattern(
        "key",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        tuple("0123456789"),
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "service",
        ENDPOINT,
        rf"""(?:(?:{_SERVICE})://|https?://[^\s/@]++@)[^\s"']+""",
        ("://",),
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"""(?i)(?:host(?:name)?|endpoint|server){_ASSIGNMENT}\w[^\s"',;]*""",
        _ASSIGNMENT_OPERATORS,
        r"\w\.\w|localhost",
    ),
)
_SCOPE_BREAK = CredentialPattern(
    "break",
    BOUNDARY,
    r"\n(?:[ \t]*+|-{3,}+|\[[^\]\n]++\])\r?(?=\n)",
    tuple("\n" + next_char for next_char in "\n\r\t -["),
)


def _find_matches(kind: CredentialPattern) -> Column:
    """Return a pattern's matches in ``text``, each with its preceding gap, length and validity."""
    text = F.col("text")
    matches = F.zip_with(
        F.split(text, kind.pattern),
        F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        lambda gap, match: F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.role).alias("role"),
            F.lit(kind in STRONG_PATTERNS).alias("strong"),
            F.length(gap).alias("skipped"),
            F.length(match).alias("size"),
            match.rlike(kind.check).alias("passes"),
        ),
    )
    passes_prefilter = F.greatest(F.lit(False), *map(text.contains, kind.needs))
    return F.when(passes_prefilter & text.rlike(kind.pattern), matches).otherwise(
        F.array()
    )


def _explode_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope index."""
    kind_window = Window.partitionBy(*TEXT_KEY, "kind").orderBy("number")
    text_window = Window.partitionBy(TEXT_KEY).orderBy("start")
    return (
        scanned.filter(F.exists("matches", lambda match: match["role"] != BOUNDARY))
        .select(*TEXT_KEY, F.posexplode("matches").alias("number", "match"))
        .select(*TEXT_KEY, "number", "match.*")
        .distinct()
        .withColumn(
            "end", F.sum(F.col("skipped") + F.col("size")).over(kind_window).cast("int")
        )
        .withColumn("start", F.col("end") - F.col("size"))
        .filter("passes")
        .withColumn("scope", F.count_if(F.col("role") == BOUNDARY).over(text_window))
        .filter(F.col("role") != BOUNDARY)
        .select(*TEXT_KEY, "scope", "kind", "role", "strong", "start", "end")
    )


def _confirm_weak_matches(matches: DataFrame) -> DataFrame:
    """Return weak matches that have a complementary match anywhere in the same scope.

    A secret and any other role are complementary. Matches contained in a strong match are
    excluded. Window functions avoid a self-join, so each scope costs one sort regardless of the
    distance between its matches.
    """
    scope_window = Window.partitionBy(*TEXT_KEY, "scope")
    is_secret = F.col("role") == SECRET
    has_complement = F.bool_or(is_secret).over(scope_window) & F.bool_or(
        ~is_secret
    ).over(scope_window)
    strong_end = F.max(F.when(F.col("strong"), F.col("end")).otherwise(0))
    in_strong_match = strong_end.over(scope_window.orderBy("start")) >= F.col("end")
    return (
        matches.withColumn("reported", has_complement & ~in_strong_match)
        .filter("reported and not strong")
        .select(*TEXT_KEY, "kind", "start", "end")
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets and their associated identifiers and endpoints in ``documents`` (doc_id, text).

    Returns one row per input row with ``doc_id``, ``text_hash`` and ``spans``, for use with
    ``redact``. Spans are sorted by start offset, then in ``STRONG_PATTERNS`` and ``WEAK_PATTERNS``
    order. Spans of different kinds may overlap, and an assignment's span includes the key name.
    Null and empty texts have no spans, and duplicate rows get identical spans. Long texts are not
    truncated. Other columns and rows with a null ID are ignored. Empty input produces empty output.
    """
    patterns = (*STRONG_PATTERNS, *WEAK_PATTERNS)
    matches = F.concat(*map(_find_matches, (*patterns, _SCOPE_BREAK))).alias("matches")
    scanned = select_texts(documents).select(
        "doc_id", text_hash().alias("text_hash"), matches
    )
    scanned = stage_as_parquet(scanned, "credential-matches")
    valid_matches = stage_as_parquet(_explode_matches(scanned), "credential-parts")
    confirmed_weak = _confirm_weak_matches(valid_matches)

    pattern_order = F.array_position(
        F.lit([pattern.name for pattern in patterns]), F.col("kind")
    )
    sortable_span = F.struct(
        "start", pattern_order, F.struct("kind", "start", "end").alias("span")
    )
    spans = (
        confirmed_weak.unionByName(
            valid_matches.filter("strong").select(confirmed_weak.columns)
        )
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    with_spans = scanned.select(TEXT_KEY).join(spans, TEXT_KEY, "left")
    return with_spans.withColumn("spans", F.coalesce("spans", F.array()))
