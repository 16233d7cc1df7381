"""Build a Merkle manifest of a table: a root digest that commits to every row, and a short inclusion proof per row.

The rows of each group are the leaves of a subtree, and the subtree roots (**subroots**) are the leaves of a top-level
tree. A parent is the digest of a **run** of consecutive nodes. Proofs are built by pointer jumping: each node starts
with a path segment holding its siblings, and each self-join appends its ancestor's segment, doubling the distance
covered. A tree of height h therefore takes about log2(h) joins.

Nodes use heap indexing: the root is 1, and the parent of n is n DIV arity. This requires subtrees of equal height, so
the root of a shorter subtree is promoted unchanged. Digests are SHA-256, stored and hashed as lowercase hex.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    when,
)

from fieldobs.operators.joins import balanced_join, join_lookup
from fieldobs.operators.ordering import with_running_total
from fieldobs.sources import filesystem
from fieldobs.sources.scratch import materialize

# Each proof step holds a node's left and right siblings, concatenated into one string per side.
_EMPTY_PROOF_PATH = "CAST(array() AS array<struct<before string, after string>>)"

_TABLES = ("leaves", "runs")


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (None for an empty table) and the two tables used to assemble inclusion proofs.

    ``leaves`` holds each row's ``id``, ``leaf`` digest and ``node`` index. ``runs`` holds each leaf ``parent`` with its
    ``children``, its ``subroot`` and its path ``segment`` to the root. Full proofs are several times larger than
    both tables, so they are only assembled after the last shuffle.
    """

    root: str | None
    leaves: DataFrame
    runs: DataFrame
    columns: Sequence[str]
    id_column: str
    arity: int

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> "Manifest":
        tables = {name: spark.read.parquet(f"{directory}/{name}") for name in _TABLES}
        return cls(
            **tables,
            **json.loads(filesystem.read_text(spark, f"{directory}/manifest.json")),
        )

    def write(self, directory: str) -> None:
        """Write the manifest to a new directory. ``manifest.json`` is written last and acts as the commit marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{directory}/{name}")
        metadata = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        filesystem.publish_text(
            self.leaves.sparkSession,
            f"{directory}/manifest.json",
            json.dumps(metadata, indent=1),
        )

    def proofs(self) -> DataFrame:
        """Return each leaf's id, ``leaf``, ``subroot``, ``root`` and ``proof`` (one step per level, bottom-up)."""
        return self._with_proofs(self.leaves.select("id", "node"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        There is one output row per input row. A modified row is checked with the proof of the first leaf with its id,
        which yields a different root. If its id is null or unknown, its leaf, proof and folded root are null.
        """
        row_hashes = materialize(
            _hash_rows(df, self.id_column, self.columns).toDF("id", "claimed")
        )
        by_digest = self.leaves.groupBy(col("leaf").alias("claimed")).agg(
            F.min("node").alias("same")
        )
        by_id = self.leaves.groupBy("id").agg(F.min("node").alias("namesake"))
        matched = balanced_join(row_hashes, by_digest, "claimed", "left")
        matched = balanced_join(matched, by_id, "id", "left", keys_from=row_hashes)
        leaf_nodes = materialize(
            matched.selectExpr("id", "coalesce(same, namesake) AS node", "claimed")
        )
        return (
            self._with_proofs(leaf_nodes, "claimed")
            .withColumn("folded_root", folded_root(col("claimed"), col("proof")))
            .withColumn("verified", expr("coalesce(folded_root = root, false)"))
            .drop("claimed")
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Diff a copy of the table against the manifest, using the ``changes_since`` schema. Empty if they match.

        Inclusion proofs alone cannot detect missing or duplicated rows, because each row in the copy still verifies.
        """
        return _diff_leaves(
            self.leaves, _hash_rows(df, self.id_column, self.columns), self.id_column
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return one row per id that differs, with ``n_added`` and ``n_removed`` row counts and the ``change`` type.

        The type is 'added' or 'removed' if only one side has the id, and 'changed' otherwise. Duplicates are counted,
        and null is treated as a regular id. The source tables aren't needed, and no leaves are read if the roots match
        and the id column is among the hashed columns.
        """
        if (
            list(self.columns) != list(previous.columns)
            or self.id_column != previous.id_column
        ):
            raise ValueError("Only manifests of the same columns can be compared")
        is_unchanged = self.root == previous.root and self.id_column in self.columns
        return _diff_leaves(previous.leaves, self.leaves, self.id_column).filter(
            lit(not is_unchanged)
        )

    def _with_proofs(self, leaf_nodes: DataFrame, *extra_columns: str) -> DataFrame:
        child_index = f"int(node % {self.arity})"
        with_parent = leaf_nodes.withColumn("parent", expr(f"node DIV {self.arity}"))
        return balanced_join(with_parent, self.runs, "parent", "left").select(
            col("id").alias(self.id_column),
            expr(f"children[{child_index}] AS leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            expr(f"concat({_proof_step_sql(child_index)}, segment) AS proof"),
            *extra_columns,
        )


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash a row's values as strings, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in columns]
    return sha2(
        concat(*(coalesce(_length_prefix(value), lit("-")) for value in values)), 256
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. This is enough to verify one row against a published root."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def build_manifest(
    df: DataFrame,
    columns: Sequence[str],
    *,
    id_column: str = "doc_id",
    within: str | None = None,
    arity: int = 8,
) -> Manifest:
    """Build a Merkle manifest over the given ``columns`` of all rows, with one subtree per value of ``within``.

    Leaves are sorted by id (nulls first), then by digest. Groups are sorted by the UTF-8 bytes of their values (nulls
    first). Duplicate rows each get a leaf. A trailing run is hashed even if it has only one node, but a level with only
    one node is the root of its tree. Other columns are ignored regardless of name. Text of any length is read once,
    and only its digest is shuffled. An empty table has no root and no proofs.
    """
    if arity < 2 or not columns:
        raise ValueError(
            "A manifest needs an arity of at least 2, and at least one column"
        )
    group = (
        coalesce(concat(lit("+"), col(within).cast("string")), lit(""))
        if within
        else lit("")
    )
    leaves, subtree_height, height = _index_leaves(
        _hash_rows(df, id_column, columns, group.alias("subtree")), arity
    )

    levels, nodes = [], leaves.selectExpr("node", "leaf AS digest")
    for level in range(1, height + 1):
        levels.append(
            materialize(_build_parent_level(nodes, arity, subtree_height - level))
        )
        nodes = levels[-1]
    root = next((row.digest for row in nodes.take(1)), None)

    paths = _paths_to_root(levels, arity).selectExpr(
        "node", "segment", "subroot AS subroot_above"
    )
    runs = (
        levels[0]
        .join(paths, "node", "left")
        .select(
            col("node").alias("parent"),
            "children",
            "hands_up",
            expr(f"coalesce(segment, {_EMPTY_PROOF_PATH}) AS segment"),
            coalesce("subroot", "subroot_above").alias("subroot"),
        )
    )
    return Manifest(root, leaves, materialize(runs), tuple(columns), id_column, arity)


def _length_prefix(value: Column) -> Column:
    return concat(octet_length(value).cast("string"), lit(":"), value)


def _hash_rows(
    df: DataFrame, id_column: str, columns: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return df.select(
        col(id_column).alias("id"), leaf_digest(columns).alias("leaf"), *extra_columns
    )


def _diff_leaves(before: DataFrame, after: DataFrame, id_column: str) -> DataFrame:
    """Count added and removed rows per id. Map-side aggregation avoids skew from duplicate rows or hot ids."""
    combined = before.selectExpr("id", "leaf", "1 AS had", "0 AS has").union(
        after.selectExpr("id", "leaf", "0", "1")
    )
    return (
        combined.groupBy("id", "leaf")
        .agg(F.sum("had").alias("had"), F.sum("has").alias("has"))
        .groupBy("id")
        .agg(
            expr("sum(greatest(has - had, 0)) AS n_added"),
            expr("sum(greatest(had - has, 0)) AS n_removed"),
            expr(
                "CASE WHEN sum(had) = 0 THEN 'added' WHEN sum(has) = 0 THEN 'removed' ELSE 'changed' END AS change"
            ),
        )
        .filter("n_added + n_removed > 0")
        .withColumnRenamed("id", id_column)
    )


def _index_leaves(leaves: DataFrame, arity: int) -> tuple[DataFrame, int, int]:
    """Return the leaves with their ``node`` index, the subtree height and the total tree height."""
    # ``serial`` is only a tiebreaker, so that many duplicate rows can be partitioned like any other range of leaves.
    leaves = materialize(
        leaves.withColumns({"serial": monotonically_increasing_id(), "one": lit(1)})
    )
    groups = materialize(leaves.groupBy("subtree", "one").count())
    group_count, max_group_size = groups.selectExpr(
        "count(*)", "coalesce(max(count), 0)"
    ).first()
    subtree_height = max(_levels_above(max_group_size, arity), 1)
    height = subtree_height + _levels_above(group_count, arity)
    if arity**height > 2**62:
        raise ValueError(
            f"{group_count} groups of up to {max_group_size} rows can't be numbered; use fewer groups"
        )

    group_ranks = with_running_total(groups, "one", ["subtree"], "one", "rank").select(
        "subtree", "rank"
    )
    ranked_leaves = with_running_total(
        leaves, "subtree", ["id", "leaf", "serial"], "one", "place"
    )
    node_expr = (
        f"{arity**height}L + (rank - 1) * {arity**subtree_height}L + place - 1 AS node"
    )
    indexed = join_lookup(
        ranked_leaves, group_ranks, "subtree", keys_from=leaves
    ).selectExpr("id", "leaf", node_expr)
    return materialize(indexed), subtree_height, height


def _levels_above(node_count: int, arity: int) -> int:
    levels = 0
    while arity**levels < node_count:
        levels += 1
    return levels


def _build_parent_level(
    nodes: DataFrame, arity: int, levels_to_subroot: int
) -> DataFrame:
    """Hash nodes into their parents. A node that is alone in its group is promoted unchanged (``hands_up``)."""
    is_group_start = (
        f"node % {arity**levels_to_subroot}L = 0" if levels_to_subroot >= 0 else "false"
    )
    return (
        nodes.groupBy(expr(f"node DIV {arity}").alias("node"))
        .agg(expr("sort_array(collect_list(struct(node, digest))).digest AS children"))
        .withColumn("hands_up", expr(f"{is_group_start} AND size(children) = 1"))
        .withColumn(
            "digest",
            expr("if(hands_up, children[0], sha2(array_join(children, ''), 256))"),
        )
        .withColumn("subroot", when(lit(levels_to_subroot == 0), col("digest")))
    )


def _proof_step_sql(child_index: str) -> str:
    """Build the SQL expression for the proof segment from ``children[child_index]`` to its parent."""
    before = f"slice(children, 1, {child_index})"
    after = f"slice(children, {child_index} + 2, size(children))"
    siblings = f"named_struct('before', array_join({before}, ''), 'after', array_join({after}, ''))"
    return f"if(hands_up, {_EMPTY_PROOF_PATH}, array({siblings}))"


def _paths_to_root(levels: Sequence[DataFrame], arity: int) -> DataFrame:
    """Return the path ``segment`` to the root, and any ``subroot`` on that path, for each non-root leaf parent."""
    parents = reduce(DataFrame.union, levels[1:], levels[0].limit(0))
    paths = parents.selectExpr(
        "*", "explode(sequence(0, size(children) - 1)) AS place"
    ).selectExpr(
        f"node * {arity} + place AS node",
        "node AS ancestor",
        f"{_proof_step_sql('place')} AS segment",
        "subroot",
    )
    depth, distance = len(levels) - 1, 1
    while distance < depth:
        # Only nodes at least ``distance`` above the lowest level are jump targets. The lookup shrinks as fan-in grows.
        jumps = paths.filter(f"node < {2 * arity ** (depth - distance)}L").toDF(
            "ancestor", "further", "rest", "passed"
        )
        paths = materialize(
            join_lookup(paths, jumps, "ancestor", "left").selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                f"concat(segment, coalesce(rest, {_EMPTY_PROOF_PATH})) AS segment",
                "coalesce(subroot, passed) AS subroot",
            )
        )
        distance *= 2
    return paths.filter(f"node >= {arity**depth}L")
