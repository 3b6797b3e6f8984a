"""Approximate nearest neighbours from a hash-prefix forest that is split over the cluster.

Vectors are dealt into shards of bounded size by id, so copies of one vector spread evenly, and
queries visit the shards in blocks of bounded size. A first, shallow search bounds the distance of
each query's last neighbour. In the second, every shard ascends only as far as that bound demands,
so shards without a near vector are left almost at once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickledger.llm.buffers import concat_ranges
from clickledger.llm.hash_forest import MAX_TREES, HashForest
from clickledger.scratch import stage_as_parquet

# Vector components and tree entries that one task holds, of the rows and of the queries each.
TASK_VALUES = 1 << 21

_MIN_SHARD_SIZE = 1 << 15
_CELL_KEY = ["dimensions", "shard", "block"]
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double"


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    """The rows with an id and a vector that is finite, complete and not zero."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    usable = (
        F.col(id_column).isNotNull()
        & finite
        & F.exists(vector, lambda value: value != 0)
    )
    return rows.filter(usable).select(
        F.col(id_column).cast("long"), "embedding", F.size(vector).alias("dimensions")
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), -1).astype(np.float64)


def _limit_duplicate_vectors(
    shard: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their vectors. Of equal vectors only the first ``count`` can ever win."""
    ids, once = np.unique(shard["vec_id"].to_numpy(), return_index=True)
    vectors = _to_matrix(shard)[once]
    as_bytes = vectors.view(f"V{vectors[0].nbytes}").reshape(-1)
    _, groups, sizes = np.unique(as_bytes, return_inverse=True, return_counts=True)
    kept = np.sort(groups.argsort(kind="stable")[concat_ranges(0, sizes) < count])
    return ids[kept], vectors[kept]


def _search_shard(
    shard: pa.Table, queries: pa.Table, *, k: int, trees: int, recall: float
) -> pa.Table:
    """Index one shard and search it for one block of queries."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(queries):
        ids, vectors = _limit_duplicate_vectors(shard, k + 1)
        forest = HashForest(vectors, trees)
        asked = _to_matrix(queries)
        known = (queries[name].to_pylist() for name in ("query_id", "reach"))
        for query, strings, query_id, reach in zip(
            asked, forest.strings(asked), *known
        ):
            rows, distances = forest.search(query, strings, k + 1, reach, recall)
            wanted = (ids[rows] != query_id) & (reach is None or distances <= reach)
            found.append(
                (np.full(wanted.sum(), query_id), ids[rows[wanted]], distances[wanted])
            )
    return pa.table(
        list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "distance"]
    )


def _partition_and_replicate(
    rows: DataFrame, id_column: str, counts: dict[str, int], own: str, other: str
) -> GroupedData:
    """Give each row one of its ``own`` parts by id, and copy it to all of the ``other`` side's."""
    return rows.select(
        "*",
        F.pmod(F.hash(id_column), F.lit(counts[own])).alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(counts[other] - 1))).alias(other),
    ).groupBy(_CELL_KEY)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 64,
    task_values: int = TASK_VALUES,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to ``queries`` (query_id, embedding).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact Euclidean ``distance``; ties
    go to the smaller id. Each true neighbour is found with a probability of at least ``recall``,
    at any size. A row is never the neighbour of the query with its own id, and only vectors of
    equal length are compared. Vectors that are null, empty or zero, or hold null or non-finite
    components, take no part. Repeated rows count once. Other columns and rows without an id are
    ignored, and if either table is empty, so is the result.
    """
    if not 0 < trees <= MAX_TREES:
        raise ValueError(f"a forest has 1 to {MAX_TREES} trees")
    vectors = _filter_valid_vectors(vectors, "vec_id")
    queries = stage_as_parquet(
        _filter_valid_vectors(queries, "query_id").dropDuplicates(["query_id"]),
        "queries",
    )
    stored, asked = (
        rows.agg(F.sum(F.col("dimensions") + trees)).first()[0] or 1
        for rows in (vectors, queries)
    )
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    counts = {
        "shard": max(
            -(-stored // task_values), min(cores, -(-stored // _MIN_SHARD_SIZE))
        ),
        "block": -(-asked // task_values),
    }
    shards = _partition_and_replicate(vectors, "vec_id", counts, "shard", "block")
    search_shard = partial(_search_shard, k=k, trees=trees, recall=recall)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )

    def search(with_reach: DataFrame) -> DataFrame:
        blocks = _partition_and_replicate(
            with_reach, "query_id", counts, "block", "shard"
        )
        return shards.cogroup(blocks).applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)

    def nearest(found: DataFrame) -> DataFrame:
        ranked = found.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.filter(F.col("rank") <= k)

    shallow = nearest(search(queries.withColumn("reach", F.lit(None).cast("double"))))
    shallow = stage_as_parquet(shallow, "first-neighbours")
    bounds = shallow.filter(F.col("rank") == k).select("query_id", "distance")
    reach = F.coalesce("distance", F.lit(float("inf"))).alias("reach")
    deep = search(
        queries.join(bounds, "query_id", "left").select(*queries.columns, reach)
    )
    return nearest(deep.unionByName(shallow.drop("rank")).distinct())
