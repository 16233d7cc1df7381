"""Exact top-k inner product search with term-at-a-time scoring.

Queries are split into blocks of bounded size. Each block is broadcast in turn, and the candidates are scanned without
a shuffle. A task builds an inverted index for each shard of its candidates, with one posting list per dimension. Each
query accumulates its weighted postings into a dense score array, and partition-based selection picks the top k. The
task keeps a running top k per query across its shards, and only those results are shuffled and merged.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from fieldobs.llm.arrays import (
    iter_groups,
    group_indices,
    positions_in_group,
    iter_bounded_slices,
)
from fieldobs.llm.vectors import is_finite
from fieldobs.operators.joins import prepare_unbounded_lookup
from fieldobs.operators.ordering import top_n_per_group, with_running_total
from fieldobs.operators.scaling import repartition_scan
from fieldobs.sources.outputs import write_parallelism
from fieldobs.sources.scratch import materialize, scratch_folder, store
from fieldobs.sources.shipping import ship_package

# A query block uses eight bytes per component.
COMPONENTS_PER_BLOCK = 2**22
COMPONENTS_PER_SHARD = 2**20

_TOP_K_SCHEMA = "query_id long, id long, score long"


class _Postings(NamedTuple):
    """The rows with a nonzero weight in one dimension. Dense dimensions store all rows to avoid indexed lookups."""

    rows: np.ndarray | slice
    weights: np.ndarray


def quantize(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Returns null unless all are finite; raises on long overflow."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error("A component overflows a long")
        )

    return when(is_finite(vector), transform(vector, quantize_component))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    components_per_block: int = COMPONENTS_PER_BLOCK,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product of integer vectors, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, the candidate's id and the exact ``score``. Raises if a score overflows
    a long. Ties go to the smaller id. With fewer than ``k`` candidates all are returned, so a query with none
    produces no rows. Vectors may differ in length; missing components count as zero. Rows with a null id, vector or
    component are dropped, rows are deduplicated by id keeping the greatest vector, and other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_package(spark)
    # Every task processes every query, so base the partition count on cluster size rather than table size.
    candidates = _deduplicate_by_id(
        _filter_valid_vectors(candidates, id_column, vector)
    ).coalesce(write_parallelism(spark))
    scratch_dir = scratch_folder(spark, "nearest")
    result_paths = []
    for block in _iter_query_blocks(
        _max_vector_per_id(_filter_valid_vectors(queries, id_column, vector)),
        k,
        components_per_block,
    ):
        broadcast_block = spark.sparkContext.broadcast(block)
        local_top_k_df = candidates.mapInArrow(
            partial(_search_partition, broadcast_block, k, components_per_shard),
            _TOP_K_SCHEMA,
        )
        result_paths.append(f"{scratch_dir}/{len(result_paths)}")
        top_n_per_group(
            local_top_k_df, ["query_id"], [desc("score"), "id"], k
        ).write.parquet(result_paths[-1])
        broadcast_block.destroy()
    top_k_df = spark.read.schema(f"{_TOP_K_SCHEMA}, rank int").parquet(*result_paths)
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    return typed_df.filter(
        "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _max_vector_per_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by id and materialize for reuse across blocks. Vectors are shuffled only for duplicate ids."""
    df = materialize(repartition_scan(df, df.columns))
    duplicate_ids = prepare_unbounded_lookup(
        df.groupBy("id").count().filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return df
    return materialize(
        df.join(duplicate_ids, "id", "left_anti").union(
            _max_vector_per_id(df.join(duplicate_ids, "id"))
        )
    )


def _iter_query_blocks(
    queries: DataFrame, k: int, components: int
) -> Iterator[pa.Table]:
    """Yield blocks whose size exceeds ``components`` by at most one query. Size includes each query's running top k."""
    queries = materialize(
        queries.withColumns({"load": size("vector") + 3 * k, "all": lit(0)})
    )
    num_blocks = -(-(queries.agg(F.sum("load")).first()[0] or 1) // components)
    if num_blocks == 1:
        yield queries.select("id", "vector").toArrow()
        return
    cumulative_df = with_running_total(queries, "all", ["id"], "load", "total")
    blocks_df = store(
        cumulative_df.selectExpr(
            "id", "vector", f"(total - load) DIV {components} AS block"
        ),
        "block",
    )
    for block_id in range(num_blocks):
        yield blocks_df.filter(col("block") == block_id).select(
            "id", "vector"
        ).toArrow()


def _search_partition(
    block: Broadcast, k: int, components: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top ``k`` candidates for each query in the block, as (query_id, id, score) rows."""
    top_k = np.empty((3, 0), np.int64)
    for batch in batches:
        for shard_slice in iter_bounded_slices(
            batch["vector"].value_lengths().to_numpy() + 1, components
        ):
            merged = np.hstack(
                [
                    top_k,
                    *_search_shard(block.value, batch[shard_slice].sort_by("id"), k),
                ]
            )
            merged = merged[:, np.lexsort([merged[1], ~merged[2], merged[0]])]
            top_k = merged[
                :, positions_in_group(np.unique(merged[0], return_counts=True)[1]) < k
            ]
    yield pa.record_batch(list(top_k), ["query_id", "id", "score"])


def _search_shard(
    queries: pa.Table, shard: pa.RecordBatch, k: int
) -> Iterator[np.ndarray]:
    dtype = _choose_score_dtype(queries["vector"].combine_chunks(), shard["vector"])
    ids = shard["id"].to_numpy()
    index = _build_inverted_index(shard["vector"], dtype)
    for query_id, vector in zip(queries["id"].to_pylist(), queries["vector"]):
        weights = vector.values.to_numpy().astype(dtype)
        scores = np.zeros(len(ids), dtype)
        for term in np.flatnonzero(weights).tolist():
            if postings := index.get(term):
                scores[postings.rows] += weights[term] * postings.weights
        eligible_rows = np.flatnonzero(ids != query_id)
        try:
            scores = scores[eligible_rows].astype(np.int64)
        except OverflowError:
            raise OverflowError(
                f"A score of query {query_id} overflows a long; quantise more coarsely"
            ) from None
        top_indices = _top_k_indices(scores, k)
        yield np.stack(
            [
                np.full(len(top_indices), query_id),
                ids[eligible_rows[top_indices]],
                scores[top_indices],
            ]
        )


def _choose_score_dtype(queries: pa.ListArray, candidates: pa.ListArray) -> type:
    """Return the narrower of int32 and int64 that no score can overflow, falling back to Python integers."""
    score_bound = float(candidates.value_lengths().to_numpy().max(initial=1))
    for vectors in (queries, candidates):
        components = vectors.flatten().to_numpy()
        score_bound *= max(
            float(components.max(initial=1)), -float(components.min(initial=0))
        )
    return (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**62 else object
    )


def _build_inverted_index(vectors: pa.ListArray, dtype: type) -> dict[int, _Postings]:
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    nonzero = np.flatnonzero(weights)
    rows = group_indices(lengths)[nonzero]
    terms = positions_in_group(lengths)[nonzero]
    weights = weights[nonzero].astype(dtype)
    index = {}
    for term, positions in iter_groups(terms):
        if 4 * len(positions) < len(vectors):
            index[term] = _Postings(rows[positions], weights[positions])
        else:
            index[term] = _Postings(slice(None), np.zeros(len(vectors), dtype))
            index[term].weights[rows[positions]] = weights[positions]
    return index


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
