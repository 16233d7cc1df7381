"""An exact Jaccard self-join over word n-grams using vertical partitioning (based on Rong et al., ICDE 2017).

The globally ordered n-grams are range-partitioned into fragments, and each set is split into one segment per fragment.
Each fragment is compared independently, and the partial overlaps are summed per pair. Lossless filters prune the
candidates first: a set with too many n-grams unique to it cannot match, matching sets must share one of their rarest
n-grams (prefix filter), and the n-grams remaining from that position bound the other set's size (positional filter).
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, first, max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from fieldobs.llm import linking
from fieldobs.llm.arrays import Spans, group_indices, lookup_sorted, sorted_unique
from fieldobs.llm.shingles import (
    TEXT_BYTES_PER_RANGE,
    compute_shingle_rarities,
    read_ratings,
)
from fieldobs.llm.workers import configure_text_session, sanitize_text
from fieldobs.operators.joins import prepare_lookup
from fieldobs.sources.scratch import materialize, materialize_and_release

_SHINGLES_PER_BLOCK = 2**18
_COLUMNS_PER_PRODUCT = 4096

_SETS = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.string(),
        "cohesive": pa.bool_(),
        "rarest": pa.list_(pa.int64()),
        "shared": pa.int64(),
        "segments": pa.list_(pa.binary()),
    }
)


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
    fragments: int = 4,
    classes_per_block: int = 128,
    text_bytes_per_range: int = TEXT_BYTES_PER_RANGE,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity greater than or equal to ``threshold``.

    Returns one row per integer id: the id, ``n_shingles``, ``component_id`` (the minimum id in its connected component)
    and, if ``count_links`` is set, ``n_links``. Counting requires comparing near duplicates that are already connected.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``words`` words forms a single
    shingle; a null or blank text has no shingles and is never linked. Rows with the same id are treated as one
    document with the union of their shingles. Rows with a null id are dropped, and other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    configure_text_session(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.where("id IS NOT NULL")

    shards, key_bound = compute_shingle_rarities(texts, words, text_bytes_per_range)
    pivots = np.array(
        [key_bound * i // fragments for i in range(1, fragments)], np.int64
    )
    shingle_sets = materialize_and_release(
        shards.applyInArrow(
            lambda shard: _segment_documents(shard, min_similarity, pivots),
            from_arrow_schema(_SETS),
        )
    )
    classes = linking.group_by_fingerprint(
        shingle_sets, "size", "shared", "cohesive", "rarest", "segments"
    )
    candidates = classes.selectExpr(
        "*", "posexplode(rarest) AS (place, key)"
    ).selectExpr(
        "id",
        "key",
        "size",
        f"(shared - place) * {min_similarity.numerator + min_similarity.denominator} DIV {min_similarity.numerator} - size AS largest_partner",
        f"greatest(1 / {classes_per_block}, size / {_SHINGLES_PER_BLOCK}) AS load",
    )
    find_links = linking.all_links if count_links else linking.connecting_links
    link_results = find_links(
        candidates, partial(_compared_by_fragment, classes, fragments, min_similarity)
    )
    linked = linking.with_links(
        shingle_sets.select("id", "size", "fingerprint"), classes, link_results
    )
    result = (
        texts.select("id")
        .distinct()
        .join(linked, "id", "left")
        .selectExpr(
            "id",
            "coalesce(size, 0)",
            "coalesce(component_id, id)",
            "coalesce(n_links, 0)",
        )
        .toDF(id_column, "n_shingles", "component_id", "n_links")
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with the minimum id, per ``jaccard_join`` component. All rows with a null id are retained."""
    components = jaccard_join(docs, words, threshold, id_column=id_column, text=text)
    rows_per_id = docs.groupBy(id_column).agg(count("*").alias("rows"))
    duplicate_ids = materialize(
        components.join(rows_per_id, id_column)
        .select(
            id_column, "rows", (col(id_column) == col("component_id")).alias("kept")
        )
        .where("rows > 1 OR NOT kept")
    )
    unaffected_docs = docs.join(
        prepare_lookup(duplicate_ids.select(id_column)), id_column, "left_anti"
    )
    repeated_id_docs = docs.join(
        prepare_lookup(duplicate_ids.where("kept").select(id_column)),
        id_column,
        "left_semi",
    )
    deduplicated = repeated_id_docs.groupBy(id_column).agg(
        max_by(struct("*"), sanitize_text(text)).alias("row")
    )
    return (
        docs.limit(0)
        .unionByName(unaffected_docs)
        .unionByName(deduplicated.select("row.*"))
    )


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, least: Fraction
) -> np.ndarray | bool:
    return overlap * least.denominator >= (size_sum - overlap) * least.numerator


def _segment_documents(
    shard: pa.Table, least: Fraction, pivots: np.ndarray
) -> pa.Table:
    """Compute each document's set size and, if it can match, its class fingerprint, candidate keys and segments.

    Equal-sized sets that differ only in shingles unique to them have the same overlap with every other set, so they
    form one equivalence class. This collapses exact duplicates and pages generated from the same template.
    """
    rows = []
    for doc_id, size, keys, rarities in read_ratings(shard):
        row = {"id": doc_id, "size": size}
        overlap_slack = (
            len(keys) * least.denominator - size * least.numerator
        ) // least.denominator
        if overlap_slack >= 0:
            row |= {
                "fingerprint": hashlib.blake2b(
                    keys.tobytes() + size.to_bytes(8), digest_size=16
                ).hexdigest(),
                "cohesive": _meets_threshold(len(keys), 2 * size, least),
                "rarest": keys[
                    np.argsort(rarities, kind="stable")[: overlap_slack + 1]
                ],
                "shared": len(keys),
                "segments": [
                    segment.tobytes()
                    for segment in np.split(keys, np.searchsorted(keys, pivots))
                ],
            }
        rows.append(row)
    return pa.Table.from_pylist(rows, _SETS)


def _compared_by_fragment(
    classes: DataFrame,
    fragments: int,
    least: Fraction,
    placed: DataFrame,
    tiles: DataFrame,
) -> DataFrame:
    """Compute partial overlaps per tile and fragment, then group by tile to sum and verify them per pair."""
    segments = classes.join(placed, "id").selectExpr(
        "block", "id", "members", "size", "posexplode(segments) AS (part, segment)"
    )
    return (
        linking.with_both_blocks(tiles, segments, parts=fragments)
        .mapInArrow(
            _compute_partial_overlaps,
            "left_block long, right_block long, left binary, right binary, overlaps binary",
        )
        .groupBy("left_block", "right_block")
        .agg(
            first("left").alias("left"),
            first("right").alias("right"),
            collect_list("overlaps").alias("parts"),
        )
        .mapInArrow(
            lambda batches: (
                linking.summarize_tile_links(_verify_tile_pairs(batch, least))
                for batch in batches
            ),
            linking.FINDINGS,
        )
    )


def _compute_partial_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the segment overlap matrix and the metadata of both blocks for each tile and fragment."""
    for batch in batches:
        for tiles in linking.iter_tile_batches(batch):
            left, right = (
                [block.values for block in tiles[side]] for side in ("left", "right")
            )
            overlaps = [
                _count_overlaps(a.field("segment"), b.field("segment")).tobytes()
                for a, b in zip(left, right)
            ]
            metadata = {
                "left": list(map(_serialize_block_metadata, left)),
                "right": list(map(_serialize_block_metadata, right)),
            }
            block_ids = {name: tiles[name] for name in ("left_block", "right_block")}
            yield pa.record_batch({**block_ids, **metadata, "overlaps": overlaps})


def _serialize_block_metadata(block: pa.StructArray) -> bytes:
    return np.stack(
        [block.field(name).to_numpy() for name in ("id", "members", "size")]
    ).tobytes()


def _count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Count the keys shared by each pair of left and right segments by multiplying their incidence matrices."""
    sides = [Spans.of_bytes(segments) for segments in (left, right)]
    common_keys = np.intersect1d(
        *(sorted_unique(side.data.view(np.int64)) for side in sides), assume_unique=True
    )
    entries = [
        (
            len(side),
            group_indices(side.lengths // 8),
            lookup_sorted(common_keys, side.data.view(np.int64)),
        )
        for side in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(common_keys), _COLUMNS_PER_PRODUCT):
        stop = min(start + _COLUMNS_PER_PRODUCT, len(common_keys))
        a, b = (_build_incidence_matrix(*side, start, stop) for side in entries)
        overlaps += (a @ b.T).astype(np.int32)
    return overlaps.astype(np.min_scalar_type(overlaps.max()))


def _build_incidence_matrix(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, stop: int
) -> np.ndarray:
    in_range = (columns >= start) & (columns < stop)
    matrix = np.zeros((num_rows, stop - start), np.float32)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix


def _verify_tile_pairs(
    tiles: pa.RecordBatch, least: Fraction
) -> Iterator[tuple[linking.BlockClasses, linking.BlockClasses, np.ndarray]]:
    """Sum each tile's partial overlaps and check every pair against the similarity threshold."""
    for left, right, parts in zip(tiles["left"], tiles["right"], tiles["parts"]):
        left, right = (
            np.frombuffer(side.as_py(), np.int64).reshape(3, -1)
            for side in (left, right)
        )
        size_sums = left[2, :, None] + right[2]
        overlaps = sum(
            np.frombuffer(part, f"u{len(part) // size_sums.size}").astype(int)
            for part in parts.as_py()
        )
        is_linked = _meets_threshold(
            overlaps.reshape(size_sums.shape), size_sums, least
        )
        yield linking.BlockClasses(*left[:2]), linking.BlockClasses(
            *right[:2]
        ), is_linked
