"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.ordering import first_per_key
from clickledger.scratch import materialize
from clickledger.session import scale_partitions_for_rows

BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot when it has more rows than a single task should join. Hot keys are tracked by hash
# bucket, which bounds the size of the tracking table.
HOT_KEY_ROWS = 100_000
HOT_KEY_BUCKETS = 1 << 16

# Maximum size of the Bloom filter, which is stored as a table of 64-bit words.
SIEVE_WORDS = 1 << 21


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the Spark session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of primitive columns to check if it fits in ``BROADCAST_BYTES`` of memory."""
    string_bytes = [
        F.octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(map(F.zeroifnull, string_bytes), F.lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table that has at most one row per key.

    The lookup table is broadcast if it is small enough; otherwise see :func:`join_many_to_one`.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(key), "left")
    return join_many_to_one(df, lookup, key, skewed_like)


def join_many_to_one(
    children: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join ``children`` to ``parents``, which must have at most one row per key.

    Uses a single join. Child rows with a hot key, including the null key, are salted by their first
    non-key column, and the parent row is replicated for each salt. If ``children`` is expensive to
    compute, pass a cheaper DataFrame as ``skewed_like`` for skew detection. It never affects the
    result.
    """
    key = list(key)
    skewed_buckets = _find_skewed_buckets(
        children if skewed_like is None else skewed_like, key
    )
    if skewed_buckets is None:
        return children.join(parents, key, "left")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(skewed_buckets), _bucket(key) == F.col("_bucket"), "left"
        )
        return with_salt_counts.fillna(1, "_salts").select(
            *df.columns, salt.alias("_salt")
        )

    replicated_parents = add_salt(
        parents, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    salted_children = add_salt(children, _salt(children, key, F.col("_salts")))
    return salted_children.join(replicated_parents, [*key, "_salt"], "left").drop(
        "_salt"
    )


def join_one_to_many(
    parents: DataFrame, children: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join ``parents`` to ``children`` using a single join.

    Parents are deduplicated by key. If any key is hot, children are salted by their first non-key
    column, and each parent is replicated only for the salts its children use.
    """
    key = list(key)
    children = children.dropna(subset=key)
    if _find_skewed_buckets(children, key) is None:
        return first_per_key(parents, key).join(children, key, "left")
    num_salts = F.lit(get_shuffle_partitions(children))
    children = children.withColumn("_salt", _salt(children, key, num_salts))
    replicated_parents = (
        parents.select(*key, F.struct("*").alias("parent"))
        .unionByName(children.select(*key, "_salt"), allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.any_value("parent", True).alias("parent"),
            F.collect_set("_salt").alias("salts"),
        )
        .filter("parent is not null")
        .select("parent.*", F.explode_outer("salts").alias("_salt"))
    )
    return replicated_parents.join(children, [*key, "_salt"], "left").drop("_salt")


def prefilter_by_keys(
    df: DataFrame, reference: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` by the keys in ``reference``. Some unmatched rows may remain.

    This shrinks a large table before a join. A range filter lets Parquet skip files outside the
    key range, and a broadcast semi join filters the remaining rows if the key set is small enough.
    """
    keys = reference.select(*key)
    min_key, max_key = keys.agg(F.min(key[0]), F.max(key[0])).first()
    in_range = df.filter(F.col(key[0]).between(min_key, max_key))
    if fits_broadcast(keys):
        return in_range.join(F.broadcast(keys), list(key), "left_semi")
    return in_range


def without_keys(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing`` (left anti join)."""
    return df.join(existing.select(*key).dropna().distinct(), list(key), "left_anti")


def split_possible_duplicates(
    df: DataFrame, key: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and possible duplicates.

    Only key hashes are shuffled, so expensive deduplication can be limited to the possible
    duplicates, which may include false positives. ``df`` is evaluated several times and must be
    deterministic.
    """
    key_hash = F.xxhash64(*key)
    duplicate_hashes = df.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    with scale_partitions_for_rows(df.sparkSession, df.count()):
        return _split_by_bloom_filter(df, key_hash, duplicate_hashes)


def split_possible_matches(
    df: DataFrame, reference: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``reference`` and possible matches.

    ``df`` is not shuffled, regardless of the size of ``reference``. Possible matches may include
    false positives. Key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*key)
    return _split_by_bloom_filter(
        df, key_hash, reference.select(key_hash.alias("_hash"))
    )


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return non-matches and possible matches against a Bloom filter of ``_hash`` in ``hashes``."""
    word_index, mask = _bloom_word_and_mask(F.col("_hash"))
    bloom_filter = F.broadcast(
        materialize(
            hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
    )
    word_index, mask = _bloom_word_and_mask(key_hash)
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_contain, "left_anti"), df.join(
        bloom_filter, might_contain, "left_semi"
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a hash."""
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return F.pmod(key_hash, F.lit(SIEVE_WORDS)), bits[0].bitwiseOR(bits[1]).bitwiseOR(
        bits[2]
    )


def _bucket(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(HOT_KEY_BUCKETS))


def _salt(df: DataFrame, key: list[str], num_salts: Column) -> Column:
    """Salt by the first non-key column. Skew within that column is left for Spark to handle."""
    return F.pmod(
        F.hash(next(name for name in df.columns if name not in key)), num_salts
    )


def _find_skewed_buckets(df: DataFrame, key: list[str]) -> DataFrame | None:
    """Return each ``_bucket`` with a hot key and its salt count (``_salts``), or None if no skew."""
    hot_key_counts = df.groupBy(*key).count().filter(F.col("count") > HOT_KEY_ROWS)
    required_salts = F.ceil(F.max("count") / HOT_KEY_ROWS)
    num_salts = F.least(required_salts, F.lit(get_shuffle_partitions(df))).cast("int")
    skewed_buckets = materialize(
        hot_key_counts.groupBy(_bucket(key).alias("_bucket")).agg(
            num_salts.alias("_salts")
        )
    )
    return None if skewed_buckets.isEmpty() else skewed_buckets
