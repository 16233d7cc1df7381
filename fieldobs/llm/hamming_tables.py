"""Candidate generation from binary codes: find the items within a Hamming radius of another item.

Each item has an **entry** in one bucket of every hash table. Entries are grouped by bucket and compared locally,
and only items with a neighbour within the radius are emitted. A skewed bucket is split into parts of bounded size,
which are compared pairwise. Items within the radius of its **hub** (a pivot item) are emitted as one group without
being compared with each other, so the cost of this stage is linear in the size of a near-duplicate cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, count, expr, lit

from fieldobs.llm.arrays import group_offsets
from fieldobs.llm.binary_codes import CODE_WORDS, hamming_distances
from fieldobs.llm.linking import find_local_components
from fieldobs.operators.joins import broadcast_if_small, prepare_lookup
from fieldobs.sources.scratch import materialize

# Skewed buckets are detected from a sample of one in every SAMPLING_FACTOR items.
SAMPLING_FACTOR = 32

_ENTRY = "struct(id, code, radius)"
_KEYS = "id long, key long"
_DISTANCE_TO_HUB = "aggregate(zip_with(code, hub.code, (a, b) -> bit_count(a ^ b)), 0, (sum, bits) -> sum + bits)"


def find_candidate_groups(
    entries: DataFrame, sampled_entries: DataFrame, codes_per_part: int
) -> DataFrame:
    """Return distinct (``id``, ``key``) rows where any two items in the same bucket and within the radius share a key.

    Entries have the columns ``bucket``, ``id``, ``code`` and ``radius``. ``sampled_entries`` is only used to decide
    how the work is partitioned.
    """
    skewed_buckets = materialize(
        sampled_entries.groupBy("bucket")
        .agg(
            ceil(count("*") * SAMPLING_FACTOR / codes_per_part).alias("parts"),
            expr("min_by(struct(id, code), xxhash64(1, id)) AS hub"),
        )
        .filter("parts > 1")
    )
    if skewed_buckets.isEmpty():
        return _match_unsplit_buckets(entries).distinct()
    skewed_buckets = broadcast_if_small(skewed_buckets)
    unsplit_entries = entries.join(skewed_buckets, "bucket", "left_anti")
    return (
        _match_unsplit_buckets(unsplit_entries)
        .union(_match_split_buckets(entries.join(skewed_buckets, "bucket")))
        .distinct()
    )


def _match_unsplit_buckets(entries: DataFrame) -> DataFrame:
    buckets = entries.groupBy("bucket").agg(collect_list(expr(_ENTRY)).alias("left"))
    return (
        buckets.filter("size(left) > 1")
        .select("left")
        .mapInArrow(_group_near_items, _KEYS)
    )


def _match_split_buckets(entries: DataFrame) -> DataFrame:
    """Put items outside the hub's radius into as few separate parts as needed, and probe with only those parts."""
    members = materialize(
        entries.withColumns(
            {"away": expr(f"{_DISTANCE_TO_HUB} > radius"), "hub": col("hub.id")}
        )
    )
    probe_part_counts = members.groupBy("bucket").agg(
        expr("ceil(avg(int(away)) * max(parts)) AS seeking")
    )
    partitioned = members.join(
        prepare_lookup(probe_part_counts.filter("seeking > 0")), "bucket"
    ).withColumn(
        "part",
        expr(
            "if(away, pmod(xxhash64(2, id), seeking), seeking + pmod(xxhash64(2, id), parts))"
        ),
    )
    entry = expr(_ENTRY)
    right_bounds = "part, seeking + parts - 1"
    left_bounds = "0, least(part, seeking - 1)"
    left_entries = partitioned.filter("away").select(
        "bucket", "part", expr(f"explode(sequence({right_bounds}))"), entry, lit(None)
    )
    right_entries = partitioned.select(
        "bucket", expr(f"explode(sequence({left_bounds}))"), "part", lit(None), entry
    )
    tiles = (
        left_entries.union(right_entries)
        .toDF("bucket", "left_part", "right_part", "left", "right")
        .groupBy("bucket", "left_part", "right_part")
        .agg(*(collect_list(side).alias(side) for side in ("left", "right")))
        .filter("size(left) > 0 AND size(right) > 0")
    )
    hub_groups = members.filter("NOT away").select("id", "hub")
    return (
        tiles.select("left", "right")
        .mapInArrow(_group_near_items, _KEYS)
        .union(hub_groups)
    )


def _group_near_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row's first and last entry lists, and key each connected component by its minimum id."""
    for batch in batches:
        id_key_pairs = [np.empty((2, 0), np.int64)]
        for (a_ids, a_codes, radius), (b_ids, b_codes, _) in zip(
            _unpack_entry_lists(batch.columns[0]),
            _unpack_entry_lists(batch.columns[-1]),
        ):
            is_same_id = a_ids[:, None] == b_ids
            is_match = (hamming_distances(a_codes, b_codes) <= radius) & ~is_same_id
            if is_match.any():
                rows = is_match.any(axis=1)
                columns = is_match.any(axis=0)
                a_keys, b_keys = find_local_components(
                    a_ids[rows],
                    b_ids[columns],
                    (is_match | is_same_id)[np.ix_(rows, columns)],
                )
                id_key_pairs += [
                    np.stack([a_ids[rows], a_keys]),
                    np.stack([b_ids[columns], b_keys]),
                ]
        ids, keys = np.hstack(id_key_pairs)
        yield pa.record_batch({"id": ids, "key": keys})


def _unpack_entry_lists(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    entries = column.flatten()
    offsets = group_offsets(column.value_lengths().to_numpy()).tolist()
    ids = entries.field("id").to_numpy()
    radii = entries.field("radius").to_numpy()
    codes = (
        entries.field("code")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, CODE_WORDS)
    )
    return (
        (ids[start:end], codes[start:end], radii[start])
        for start, end in zip(offsets, offsets[1:])
    )
