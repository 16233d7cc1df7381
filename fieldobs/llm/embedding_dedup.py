"""Embedding near-duplicate detection: generate candidates from binary codes in Hamming tables, then verify by cosine.

Candidate generation shuffles only the codes. Full vectors are fetched just for the candidates, so a table without
near duplicates shuffles almost no vectors, no matter how strongly it clusters by topic.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    concat,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from fieldobs.llm import linking
from fieldobs.llm.arrays import (
    iter_groups,
    to_list_array,
    mix64,
    lookup_sorted,
    iter_bounded_slices,
)
from fieldobs.llm.binary_codes import CODE_WORDS, Coder, rescale_rows
from fieldobs.llm.hamming_tables import SAMPLING_FACTOR, find_candidate_groups
from fieldobs.llm.vectors import is_finite
from fieldobs.llm.workers import create_small_dataframe
from fieldobs.operators.joins import prepare_unbounded_lookup
from fieldobs.operators.scaling import with_columns_evaluated_once
from fieldobs.sources.scratch import materialize, materialize_and_release
from fieldobs.sources.shipping import ship_package

_CODED_AT_ONCE = 1024

_ENTRIES = "id long, code array<long>, bucket long, radius int"

# Hash tables searched per batch. Bounds the shuffle files on disk at any time, regardless of the total table count.
_TABLES_AT_ONCE = 16

# The most frequent _OWN_LENGTHS vector lengths each get a dedicated coder. All others share one at _COMMON_WIDTH.
_OWN_LENGTHS, _COMMON_WIDTH = 4, 128


@dataclass(frozen=True)
class _Codebook:
    """One coder for each of the sorted ``lengths``, followed by a fallback coder if the table has other lengths."""

    lengths: np.ndarray
    coders: list[Coder]

    def codes(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _slice_batches(batches):
            codes = np.empty((len(vectors), CODE_WORDS), np.uint64)
            for coder, indices in self._by_coder(vectors.value_lengths()):
                codes[indices] = coder.codes(vectors.take(indices))
            yield to_list_array(
                codes.view(np.int64).ravel(), np.full(len(codes), CODE_WORDS)
            )

    def in_batches(self) -> Iterator[slice]:
        num_tables = max((len(coder.masks) for coder in self.coders), default=1)
        return (
            slice(start, start + _TABLES_AT_ONCE)
            for start in range(0, num_tables, _TABLES_AT_ONCE)
        )

    def entries(
        self, batches: Iterator[pa.RecordBatch], table_slice: slice
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            codes = (
                batch["code"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, CODE_WORDS)
            )
            for coder, indices in self._by_coder(batch["length"]):
                keys = replace(coder, masks=coder.masks[table_slice]).keys(
                    codes[indices]
                )
                buckets = mix64(
                    keys + batch["scope"].to_numpy().view(np.uint64)[indices]
                ).ravel()
                repeated = batch.select(["id", "code"]).take(
                    np.tile(indices, len(keys))
                )
                extra_columns = [
                    buckets.view(np.int64),
                    np.full(len(buckets), coder.radius, np.int32),
                ]
                yield pa.record_batch(
                    [*repeated.columns, *extra_columns],
                    ["id", "code", "bucket", "radius"],
                )

    def _by_coder(self, lengths: pa.Array) -> Iterator[tuple[Coder, np.ndarray]]:
        return (
            (self.coders[i], indices)
            for i, indices in iter_groups(
                lookup_sorted(self.lengths, lengths.to_numpy())
            )
        )


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    recall: float = 0.99,
    sample_size: int = 4096,
    codes_per_part: int = 1024,
    classes_per_block: int = 256,
) -> DataFrame:
    """Link vectors with the same length and ``within`` value whose cosine similarity is at least ``threshold``.

    Returns one row per integer id: the id, ``n_links``, ``component_id`` (the minimum id in its connected component)
    and ``kept``, which is true for that minimum id. Pairs below the threshold are never linked, and exact duplicates
    always are. A pair exactly at the threshold is found with a probability of about ``recall``, which rises with
    similarity. Each coder is trained on at most ``sample_size`` vectors, but every vector is indexed.

    A vector is never linked if it is null or zero, has a null or non-finite component, or has a null ``within`` value.
    Rows are deduplicated by id. Rows with a null id are dropped, other columns are ignored, and empty input returns
    no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    ship_package(vectors.sparkSession)
    fingerprinted = _add_fingerprints(vectors, id_column, vector, within)
    usable = fingerprinted.filter("fingerprint IS NOT NULL")
    codebook = vectors.sparkSession.sparkContext.broadcast(
        _fit_codebook(usable, threshold, recall, sample_size)
    )

    @arrow_udf("array<long>")
    def encode_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codebook.value.codes(batches)

    def build_entries(df: DataFrame, table_slice: slice) -> DataFrame:
        return df.select(
            "id", "code", "length", xxhash64("scope").alias("scope")
        ).mapInArrow(
            lambda batches: codebook.value.entries(batches, table_slice), _ENTRIES
        )

    encoded = materialize(
        usable.select(
            "id",
            "fingerprint",
            "scope",
            "length",
            encode_vectors("vector").alias("code"),
        )
        .unionByName(fingerprinted.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max(struct("fingerprint", "scope", "length", "code")).alias("one"))
        .select("id", "one.*")
    )
    classes = linking.group_by_fingerprint(
        encoded, "scope", "length", "code"
    ).withColumn("cohesive", lit(True))
    sampled = classes.filter(f"pmod(xxhash64(id), {SAMPLING_FACTOR}) = 0")
    candidate_batches = [
        materialize_and_release(
            find_candidate_groups(
                build_entries(classes, table_slice),
                build_entries(sampled, table_slice),
                codes_per_part,
            )
        )
        for table_slice in codebook.value.in_batches()
    ]
    candidate_groups = reduce(
        lambda acc, df: acc.union(df).distinct(), candidate_batches
    )

    def compare_tiles(block_assignments: DataFrame, tiles: DataFrame) -> DataFrame:
        lookup = prepare_unbounded_lookup(
            classes.select("id", "fingerprint", "members").join(block_assignments, "id")
        )
        candidate_vectors = usable.join(lookup, ["id", "fingerprint"]).dropDuplicates(
            ["id"]
        )
        blocks = candidate_vectors.selectExpr(
            "id", "members", "scope", "vector", "block", "0 AS part"
        )
        return linking.with_both_blocks(tiles, blocks).mapInArrow(
            lambda batches: (
                linking.summarize_tile_links(_rerank_by_cosine(batch, threshold))
                for batch in batches
            ),
            linking.FINDINGS,
        )

    candidates = candidate_groups.selectExpr(
        "*", "0 AS size", "0 AS largest_partner", f"1 / {classes_per_block} AS load"
    )
    if candidate_groups.isEmpty():
        link_results = create_small_dataframe(
            vectors.sparkSession, [], linking.FINDINGS
        )
    else:
        link_results = linking.all_links(candidates, compare_tiles)
    linked = linking.with_links(
        encoded.select("id", "fingerprint"), classes, link_results
    )
    return linked.select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        expr("id = component_id AS kept"),
    )


def _add_fingerprints(
    vectors: DataFrame, id_column: str, vector: str, within: str | None
) -> DataFrame:
    """Drop rows with a null id and fingerprint valid vectors. Exact duplicates within a scope share a fingerprint."""
    scope = concat(
        size(vector), lit(":"), col(within).cast("string") if within else lit("")
    )
    df = vectors.select(col(id_column).cast("long"), scope, vector).toDF(
        "id", "scope", "vector"
    )
    is_valid = is_finite(col("vector")) & expr(
        "scope IS NOT NULL AND exists(vector, component -> component <> 0)"
    )
    fingerprint = when(
        is_valid,
        expr("concat_ws(':', xxhash64(1, scope, vector), xxhash64(2, scope, vector))"),
    )
    return with_columns_evaluated_once(
        df.filter("id IS NOT NULL"), fingerprint=fingerprint, length=size("vector")
    )


def _fit_codebook(
    usable: DataFrame, threshold: float, recall: float, sample_size: int
) -> _Codebook:
    top_lengths = (
        usable.groupBy("length", "scope")
        .agg(approx_count_distinct("fingerprint").alias("vectors"))
        .groupBy("length")
        .agg(F.max("vectors").alias("population"))
        .orderBy(desc("population"), "length")
        .take(_OWN_LENGTHS + 1)
    )

    def fit_coder(df: DataFrame, width: int, population: int) -> Coder:
        sample = (
            df.orderBy(xxhash64("id"), "fingerprint")
            .limit(sample_size)
            .dropDuplicates(["fingerprint"])
        )
        sample_vectors = (
            sample.toArrow().sort_by("fingerprint")["vector"].combine_chunks()
        )
        return Coder.fit(sample_vectors, width, population, threshold, recall)

    dedicated = sorted(top_lengths[:_OWN_LENGTHS])
    fallback = top_lengths[_OWN_LENGTHS:]
    lengths = [length for length, _ in dedicated]
    coders = [
        fit_coder(usable.filter(col("length") == length), length, population)
        for length, population in dedicated
    ]
    coders += [
        fit_coder(
            usable.filter(~col("length").isin(lengths)), _COMMON_WIDTH, population
        )
        for _, population in fallback
    ]
    return _Codebook(np.array(lengths, np.int64), coders)


def _slice_batches(
    batches: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_bounded_slices(np.ones(len(batch), int), _CODED_AT_ONCE)
    )


def _rerank_by_cosine(
    tiles: pa.RecordBatch, threshold: float
) -> Iterator[tuple[linking.BlockClasses, linking.BlockClasses, np.ndarray]]:
    """Link pairs in the same scope whose cosine similarity is at least ``threshold``."""
    for left, right in zip(_iter_blocks(tiles["left"]), _iter_blocks(tiles["right"])):
        a, b = (
            block.matrix(max(left.lengths.max(), right.lengths.max()))
            for block in (left, right)
        )
        cosines = a @ b.T / np.sqrt((a * a).sum(axis=1)[:, None] * (b * b).sum(axis=1))
        scopes = (
            pa.concat_arrays([left.scopes, right.scopes])
            .dictionary_encode()
            .indices.to_numpy()
        )
        yield left.roster, right.roster, (
            scopes[: len(a), None] == scopes[len(a) :]
        ) & (cosines >= threshold)


class _VectorBlock:
    def __init__(self, entries: pa.StructArray) -> None:
        self.roster = linking.BlockClasses(
            entries.field("id").to_numpy(), entries.field("members").to_numpy()
        )
        self.scopes = entries.field("scope")
        self.vectors = entries.field("vector")
        self.lengths = self.vectors.value_lengths().to_numpy()

    def matrix(self, width: int) -> np.ndarray:
        """Return the rescaled vectors as a float64 matrix, zero-padded to ``width`` columns."""
        padded = np.zeros((len(self.lengths), width))
        padded[np.arange(width) < self.lengths[:, None]] = (
            self.vectors.flatten().to_numpy()
        )
        return rescale_rows(padded)


def _iter_blocks(column: pa.ListArray) -> Iterator[_VectorBlock]:
    return (_VectorBlock(entries.values) for entries in column)
