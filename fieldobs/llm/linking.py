"""Compute links and connected components from candidate keys without enumerating all pairs in a large group.

Items are first deduplicated into equivalence **classes**. Classes that share a candidate key are grouped into
**blocks** of bounded size. A **tile** is a pair of blocks with at least one candidate pair between them. A task
compares a tile as a matrix and emits one row per linked class, with its link count and a representative class that
it is connected to.

The candidates input has one row per class ``id`` and ``key``, with the class's ``load`` (the fraction of a block it
occupies), its ``size``, and ``largest_partner`` (the maximum size of a class it could link to through this key).
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    lit,
    sort_array,
    struct,
)

from fieldobs.llm.arrays import iter_bounded_slices
from fieldobs.operators.components import connected_components
from fieldobs.operators.joins import balanced_join, join_lookup
from fieldobs.sources.scratch import materialize

FINDINGS = "id long, links long, leader long"

# Hot keys are salted so that tile generation uses one task per this many classes sharing the key.
_CLASSES_PER_SALT = 16_384

_PAIRS_PER_SLICE = 2**21

# Takes block assignments (``id``, ``block``) and tiles (``left_block``, ``right_block``); returns ``FINDINGS`` rows.
Comparison = Callable[[DataFrame, DataFrame], DataFrame]


class BlockClasses(NamedTuple):
    """Class ids and member counts for a block, aligned with the rows or columns of a tile."""

    ids: np.ndarray
    members: np.ndarray


def group_by_fingerprint(items: DataFrame, *payload: str) -> DataFrame:
    """Materialize one row per non-null ``fingerprint`` with its minimum ``id``, member count and shared payload."""
    return materialize(
        items.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("members"),
            *(first(name).alias(name) for name in payload),
        )
    )


def all_links(candidates: DataFrame, compare: Comparison) -> DataFrame:
    """Return link summaries that count every link once. Large clusters need a tile for every pair of blocks."""
    class_keys = _add_key_stats(candidates)
    blocks = _assign_blocks(_assign_anchors(class_keys))
    return materialize(
        compare(blocks, _build_tiles(class_keys.withColumn("seeks", lit(True)), blocks))
    )


def connecting_links(candidates: DataFrame, compare: Comparison) -> DataFrame:
    """Return link summaries with the same components as ``all_links``, skipping classes known to be connected.

    The first pass compares each block with itself and with the blocks of its keys' hubs, which connects the core of a
    large cluster in linear time. The second compares only classes outside a hub's component with others sharing its key.
    """
    class_keys = _add_key_stats(candidates)
    anchors = _assign_anchors(class_keys)
    blocks = _assign_blocks(anchors)
    hub_tiles = _build_tiles(class_keys.withColumn("seeks", expr("id = hub")), blocks)
    summaries = materialize(
        compare(blocks, hub_tiles.union(blocks.select("block", "block")).distinct())
    )

    block_counts = (
        class_keys.join(blocks, "id")
        .groupBy("key", "hub")
        .agg(count_distinct("block").alias("blocks"))
    )
    pending_keys = materialize(
        block_counts.filter("blocks > 2").select("key", col("hub").alias("id"))
    )
    if pending_keys.isEmpty():
        return summaries
    components = materialize(_groups(summaries))
    hub_components = pending_keys.join(components, "id", "left").selectExpr(
        "key", "coalesce(least, id) AS hub_group"
    )
    class_keys = materialize(
        join_lookup(class_keys, hub_components, "key")
        .join(components, "id", "left")
        .selectExpr("id", "key", "holders", "coalesce(least, id) <> hub_group AS seeks")
    )
    outside_flags = class_keys.groupBy("id").agg(bool_or("seeks").alias("outside"))
    blocks = _assign_blocks(
        anchors.join(outside_flags, "id").selectExpr(
            "id", "xxhash64(home, outside) AS home", "load"
        )
    )
    return summaries.union(
        materialize(compare(blocks, _build_tiles(class_keys, blocks)))
    )


def with_both_blocks(tiles: DataFrame, rows: DataFrame, parts: int = 1) -> DataFrame:
    """Add the rows of each tile's two blocks as ``left`` and ``right`` arrays, sorted by ``id``.

    Each row must have a ``part`` less than ``parts``. The output has one row per tile and part.
    """
    entry = struct("id", *rows.drop("id", "block", "part").columns)
    blocks = materialize(
        rows.groupBy(struct("block", "part")).agg(sort_array(collect_list(entry)))
    )
    join_keys = {
        f"{side}_key": struct(col(f"{side}_block").alias("block"), "part")
        for side in ("left", "right")
    }
    tiles = (
        materialize(tiles)
        .withColumn("part", expr(f"explode(sequence(0, {parts - 1}))"))
        .withColumns(join_keys)
    )
    with_left = balanced_join(tiles, blocks.toDF("left_key", "left"), "left_key")
    return balanced_join(
        with_left, blocks.toDF("right_key", "right"), "right_key", keys_from=tiles
    ).drop(*join_keys)


def iter_tile_batches(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``with_both_blocks`` output into batches whose comparison matrices fit in memory."""
    heights, widths = (
        tiles[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("left", "right")
    )
    return (
        tiles[batch_slice]
        for batch_slice in iter_bounded_slices(heights * widths, _PAIRS_PER_SLICE)
    )


def summarize_tile_links(
    tiles: Iterable[tuple[BlockClasses, BlockClasses, np.ndarray]],
) -> pa.RecordBatch:
    """Build ``FINDINGS`` rows from tiles given as (left classes, right classes, adjacency matrix)."""
    summaries = [np.empty((3, 0), np.int64)]
    for left, right, adjacency in tiles:
        same_block = left.ids[0] == right.ids[0]
        if same_block:
            np.fill_diagonal(adjacency, True)
        left_labels, right_labels = find_local_components(
            left.ids, right.ids, adjacency
        )
        summaries.append(
            np.stack(
                [
                    left.ids,
                    adjacency @ right.members - same_block * left.members,
                    left_labels,
                ]
            )
        )
        if not same_block:
            summaries.append(
                np.stack([right.ids, left.members @ adjacency, right_labels])
            )
    ids, link_counts, labels = np.concatenate(summaries, axis=1)
    return pa.record_batch({"id": ids, "links": link_counts, "leader": labels}).filter(
        link_counts > 0
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a tile with the minimum id reachable within that tile."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (next_left == left).all():
            return left, right
        left = next_left


def with_links(items: DataFrame, classes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items with ``id`` and ``fingerprint``.

    Members of the same class count as linked to each other if the class is ``cohesive``.
    """
    class_stats = (
        classes.join(
            summaries.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(_groups(summaries), "id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(links, 0) + if(cohesive, members - 1, 0) AS n_links",
            "coalesce(least, id) AS component_id",
        )
        .filter("n_links > 0")
    )
    enriched = join_lookup(
        items.filter("fingerprint IS NOT NULL"), class_stats, "fingerprint", "left"
    )
    return (
        enriched.unionByName(
            items.filter("fingerprint IS NULL"), allowMissingColumns=True
        )
        .withColumns(
            {
                "n_links": expr("coalesce(n_links, 0)"),
                "component_id": coalesce("component_id", "id"),
            }
        )
        .drop("fingerprint")
    )


def _add_key_stats(candidates: DataFrame) -> DataFrame:
    """Add each key's minimum id (``first``), class count (``holders``) and ``hub``, and prune unmatchable candidates.

    The smaller class of a linked pair always satisfies ``size <= largest_partner``, so a candidate cannot match if its
    ``largest_partner`` is below the smallest such size for the key. The hub is the class with the most slack
    (``largest_partner - size``), which makes it the most likely to link.
    """
    key_stats = candidates.groupBy("key").agg(
        F.min("id").alias("first"),
        count("*").alias("holders"),
        expr("min(size) FILTER (WHERE size <= largest_partner) AS smallest"),
        expr("min(struct(size - largest_partner, id)).id AS hub"),
    )
    enriched = join_lookup(
        candidates, key_stats.filter("holders > 1 AND smallest IS NOT NULL"), "key"
    )
    return materialize(
        enriched.filter("largest_partner >= smallest").drop(
            "size", "largest_partner", "smallest"
        )
    )


def _assign_anchors(class_keys: DataFrame) -> DataFrame:
    """Assign each class an anchor (``home``) via two minimum-id hops. Most of its candidates get the same anchor."""
    hops = materialize(
        class_keys.groupBy("id").agg(
            F.min("first").alias("via"), first("load").alias("load")
        )
    )
    anchors = balanced_join(
        hops, hops.selectExpr("id AS via", "via AS home"), "via", "left"
    )
    return anchors.selectExpr("id", "coalesce(home, via) AS home", "load")


def _assign_blocks(anchors: DataFrame) -> DataFrame:
    """Hash each class into a ``block``. The number of blocks per anchor is its total load, rounded up."""
    block_counts = anchors.groupBy("home").agg(ceil(F.sum("load")).alias("blocks"))
    block_expr = "xxhash64(home, pmod(xxhash64(id), blocks)) AS block"
    return materialize(
        join_lookup(anchors, block_counts, "home").selectExpr("id", block_expr)
    )


def _build_tiles(class_keys: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the distinct block pairs where a class flagged ``seeks`` shares a key with a class in the paired block."""
    key_blocks = (
        class_keys.join(blocks, "id")
        .groupBy(
            "key", "block", ceil(col("holders") / _CLASSES_PER_SALT).alias("salts")
        )
        .agg(bool_or("seeks").alias("seeks"))
    )
    targets = key_blocks.selectExpr("key", "pmod(block, salts) AS salt", "block AS a")
    probes = key_blocks.filter("seeks").selectExpr(
        "key", "explode(sequence(0, salts - 1)) AS salt", "block AS b"
    )
    pairs = targets.join(probes, ["key", "salt"])
    return pairs.selectExpr(
        "least(a, b) AS left_block", "greatest(a, b) AS right_block"
    ).distinct()


def _groups(summaries: DataFrame) -> DataFrame:
    """Map each linked ``id`` to the minimum id in its connected component (``least``)."""
    nodes = connected_components(
        summaries.filter("id <> leader").selectExpr("id AS a", "leader AS b").distinct()
    )
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("least"))
    return join_lookup(nodes, min_ids, "component").selectExpr("node AS id", "least")
