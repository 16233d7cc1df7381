"""Mix sources to target weights, producing shards that are each a representative sample of the mix.

Each source's documents are hashed into blocks, and the blocks are permuted. The source's **quota** is the number of
blocks, taken cyclically in that order, whose total size is closest to its target. A binary tree splits all quotas
across the shards with a multivariate hypergeometric draw at each node, which is equivalent to shuffling all blocks
together. Each shard traverses the tree independently to get its own disjoint range of each source's blocks. The sampled
blocks form the mix: their documents cross the network once, and are randomly ordered within their shard.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    regexp_count,
    struct,
    to_json,
    when,
    xxhash64,
)

from fieldobs.llm.arrays import group_offsets, mix64, group_indices, positions_in_group
from fieldobs.llm.workers import (
    repartition_groups_round_robin,
    create_small_dataframe,
    temp_column_name,
)
from fieldobs.operators.joins import prepare_lookup
from fieldobs.sources.scratch import materialize
from fieldobs.sources.shipping import ship_package

# The plan has one row per source and is broadcast, so a source column with higher cardinality is rejected.
MOST_SOURCES = 50_000

# By default there is one shard per SHARD_SIZE words, with the shard count clamped to these bounds.
SHARD_SIZE = 2**22
FEWEST_SHARDS = 8
MOST_SHARDS = 2**16

BLOCKS_PER_SHARD = 256

# A source needs enough blocks to get close to its target, but few enough for one task to permute their sizes.
_FEWEST_BLOCKS, _MOST_BLOCKS = 256, 2**22

# NumPy's hypergeometric sampler requires fewer than a billion items, so a larger mix uses larger blocks.
_MOST_DRAWS = 2**28

# Acceptable relative error between a quota's total size and its target.
TOLERANCE = 1e-4

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_STRIDE = 2_654_435_761

Source = str | None


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def source_sizes(
    docs: DataFrame, size: Column, source: str = "source"
) -> dict[Source, int]:
    """Return the total size of each source, in code point order. Null is a separate source and sorts last."""
    totals = (
        docs.groupBy(col(source).cast("string"))
        .agg(F.sum(_clamp_size(size)))
        .take(MOST_SOURCES + 1)
    )
    if len(totals) > MOST_SOURCES:
        raise ValueError(
            f"{source} has more than {MOST_SOURCES} values; group them into fewer sources first"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float = 1.0,
    most_passes: int = 3,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` times the total size by weight, capping each source at ``most_passes`` times its size.

    Any excess over a source's cap is redistributed to the others, and stays unallocated if all are capped. A source
    without a positive weight gets a target of 0.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    size_left = Fraction(budget) * sum(sizes.values())
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            size_left * positive_weights[source] / weight_left,
            Fraction(most_passes * sizes[source]),
        )
        size_left = size_left - targets[source]
        weight_left = weight_left - positive_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    budget: float = 1.0,
    most_passes: int = 3,
    size: Column | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    shards: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row each time a document is sampled, with its zero-based ``epoch``, ``shard`` and ``shuffle_key``.

    Rows are partitioned and sorted by ``partition_by_shard``. Each source's sampled size is within half a block of its
    target from ``source_targets``, and within ``TOLERANCE`` of it unless the source has few documents. Sizes are word
    counts unless ``size`` is given; null and negative sizes count as 0, and documents are never truncated. Null is
    treated as a regular source. Rows with the same source and id are sampled together, and a row with a null id is
    identified by its values. Input columns with the same name as an added column are overwritten. The result depends
    only on the rows and the seed, and is empty if there is nothing to sample.
    """
    if shards is not None and shards < 1:
        raise ValueError("A mix needs at least one shard")
    ship_package(docs.sparkSession)
    hash_column = temp_column_name()
    fallback_id = when(isnull(id_column), to_json(struct("*")))
    docs = docs.withColumn(hash_column, xxhash64(lit(seed), id_column, fallback_id))
    name = col(source).cast("string")
    doc_hash = col(hash_column)
    doc_size = _clamp_size(word_count() if size is None else size)
    doc_sizes_df = materialize(
        docs.select(
            name.alias("source"), doc_hash.alias("draw"), doc_size.alias("size")
        )
    )
    sizes = source_sizes(doc_sizes_df, col("size"))
    targets = source_targets(sizes, weights, budget, most_passes)
    shards = shards or min(
        max(math.ceil(sum(targets.values()) / SHARD_SIZE), FEWEST_SHARDS), MOST_SHARDS
    )

    block_size = sum(targets.values()) / Fraction(
        min(shards * BLOCKS_PER_SHARD, _MOST_DRAWS)
    )
    selected = [src for src in sizes if targets[src]]
    block_counts = (
        min(max(math.ceil(sizes[src] / block_size), _FEWEST_BLOCKS), _MOST_BLOCKS)
        for src in selected
    )
    plans = [
        (src, source_id, num_blocks)
        for source_id, (src, num_blocks) in enumerate(zip(selected, block_counts))
    ]
    plans = broadcast(
        create_small_dataframe(
            docs.sparkSession, plans, "name string, number long, blocks long"
        )
    )
    blocks_df = (
        doc_sizes_df.join(plans, expr("source <=> name"))
        .groupBy("number", pmod("draw", "blocks").alias("block"))
        .agg(F.sum("size").alias("size"))
    )
    draws_df = prepare_lookup(
        _sample_blocks(blocks_df, [targets[src] for src in selected], shards, seed)
    )

    plan_column = temp_column_name()
    draw_column = temp_column_name()
    plan = col(plan_column)
    draw = col(draw_column)
    in_block = (plan.number == draw.number) & (
        pmod(doc_hash, plan.blocks) == draw.block
    )
    mixed_df = (
        docs.join(
            plans.select(struct("*").alias(plan_column)), name.eqNullSafe(plan["name"])
        )
        .join(draws_df.select(struct("*").alias(draw_column)), in_block)
        .withColumns(
            {
                "epoch": draw.epoch,
                "shard": draw.shard,
                "shuffle_key": xxhash64(doc_hash, name, draw.epoch),
            }
        )
    )
    return partition_by_shard(
        mixed_df.drop(hash_column, plan_column, draw_column), shards
    )


def partition_by_shard(mixed_df: DataFrame, shards: int) -> DataFrame:
    """Repartition a mix so that each ``shard`` is in a single partition, sorted by ``shuffle_key``."""
    return repartition_groups_round_robin(
        mixed_df, col("shard"), shards
    ).sortWithinPartitions("shard", "shuffle_key")


def permuted_quota(
    sizes: np.ndarray, target: Fraction, rng: np.random.Generator
) -> tuple[np.ndarray, int]:
    """Return a random block order and the number of blocks, taken cyclically, whose total is closest to the target.

    The order is rotated to the first offset whose total is within tolerance, or else to the one with the least error.
    """
    order = rng.permutation(len(sizes))
    passes, remainder = divmod(target, int(sizes.sum()))
    starts = np.arange(len(order))
    prefix_sums = group_offsets(np.tile(sizes[order], 2))
    target_sums = prefix_sums[starts] + float(remainder)
    ends = np.clip(
        np.searchsorted(prefix_sums, target_sums), starts + 1, starts + len(order)
    )
    ends -= target_sums - prefix_sums[ends - 1] <= prefix_sums[ends] - target_sums
    offset = int(
        np.maximum(
            np.abs(prefix_sums[ends] - target_sums), TOLERANCE * float(target)
        ).argmin()
    )
    return np.roll(order, -offset), passes * len(order) + int(ends[offset]) - offset


def shard_ranges(
    shard: int, shards: int, quotas: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of a shard's block range for each source.

    Each tree node is seeded by the shard range it covers, so those shards compute the same split without coordination.
    """
    low, high, total = 0, shards, int(quotas.sum())
    starts = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_total = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_total)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            starts = starts + left_quotas
            quotas = quotas - left_quotas
    return starts, quotas


def locate_in_passes(
    source_ids: np.ndarray,
    positions: np.ndarray,
    quotas: np.ndarray,
    block_counts: np.ndarray,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Map each sampled position in a quota to its epoch and its index in the source's permuted blocks.

    Each epoch uses its own block order, so a repeated document gets different neighbours.
    """
    epochs, steps = np.divmod(positions, block_counts)
    offsets = (
        mix64(mix64((source_ids << 32 | epochs).astype(np.uint64)) + np.uint64(seed))
        >> 32
    ).astype(np.int64)
    return epochs, (steps * _STRIDE + offsets) % np.minimum(
        block_counts, quotas - epochs * block_counts
    )


def _clamp_size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _sample_blocks(
    blocks_df: DataFrame, targets: Sequence[Fraction], shards: int, seed: int
) -> DataFrame:
    """Return one row each time a ``block`` is sampled, with its source ``number``, ``epoch`` and ``shard``."""

    def permute_blocks(group: pa.Table) -> pa.Table:
        group, src_id = group.sort_by("block"), group["number"][0].as_py()
        order, quota = permuted_quota(
            group["size"].to_numpy(),
            targets[src_id],
            np.random.default_rng([seed, src_id]),
        )
        columns = [
            *group.select(["number", "block"]).take(order),
            np.arange(len(group)),
            np.full(len(group), quota),
        ]
        return pa.table(columns, ["number", "block", "place", "quota"])

    permuted_df = blocks_df.groupBy("number").applyInArrow(
        permute_blocks, "number long, block long, place long, quota long"
    )
    permuted_df = materialize(permuted_df)
    source_stats = sorted(permuted_df.groupBy("number", "quota").count().collect())
    _, quotas, block_counts = np.array(source_stats, np.int64).reshape(-1, 3).T

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, lengths = shard_ranges(shard, shards, quotas, seed)
                src_ids = group_indices(lengths)
                positions = starts[src_ids] + positions_in_group(lengths)
                epochs, indices = locate_in_passes(
                    src_ids, positions, quotas[src_ids], block_counts[src_ids], seed
                )
                columns = [
                    src_ids,
                    indices,
                    epochs.astype(np.int32),
                    np.full(len(indices), shard, np.int32),
                ]
                yield pa.record_batch(columns, ["number", "place", "epoch", "shard"])

    shards_df = blocks_df.sparkSession.range(shards if source_stats else 0)
    draws_df = shards_df.mapInArrow(
        sample_shards, "number long, place long, epoch int, shard int"
    )
    return draws_df.join(permuted_df, ["number", "place"]).select(
        "number", "block", "epoch", "shard"
    )
