"""Skew-resistant joins that broadcast small tables and salt hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from fieldobs.operators.screening import split_by_key_membership
from fieldobs.sources.scratch import estimated_bytes, materialize, store

# Broadcast limits: measured size for derived tables, and on-disk file size for inputs.
BROADCAST_BYTES = 64 * 2**20
_BROADCAST_FILE_BYTES = 4 * 2**20

# A key is considered hot once its estimated row count reaches this threshold.
_HOT_KEY_ROWS = 20_000
_SAMPLED_SHARE = 0.01

# Salts hash to arbitrary partitions, so many salts per partition are needed for an even distribution.
_ROWS_PER_SALT = 200
_ENOUGH_SALTS = 1024


def join_by_species(
    rows: DataFrame, species_list: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join with the species list, broadcasting it if its source files are small."""
    can_broadcast = estimated_bytes(species_list) <= _BROADCAST_FILE_BYTES
    return rows.join(
        broadcast(species_list) if can_broadcast else species_list, "species", how
    )


def prepare_lookup(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Prepare a derived lookup table of bounded size for joining with the observations.

    Spark can't estimate the size of a join or an aggregate, and would shuffle the large side before finding out.
    The table is therefore materialized and measured first, and gets a broadcast hint only if it fits in ``max_bytes``.
    """
    return broadcast_if_small(materialize(rows), max_bytes)


def prepare_unbounded_lookup(rows: DataFrame) -> DataFrame:
    """Apply ``prepare_lookup`` to a table that grows with the data, using the session's broadcast threshold."""
    return prepare_lookup(rows, _get_broadcast_threshold(rows))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the measured size is at most ``max_bytes``. ``df`` should be cheap to rescan."""
    return broadcast(df) if _measure_size_bytes(df) <= max_bytes else df


def prefilter_by_keys(large: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter ``large`` to the keys in ``other`` without shuffling it. Large key sets may yield false positives."""
    keys = materialize(other.select(key).distinct())
    if _measure_size_bytes(keys) > BROADCAST_BYTES:
        return split_by_key_membership(large, keys, key)[0]
    return store(large.join(broadcast(keys), key, "left_semi"))


def join_lookup(
    large: DataFrame,
    derived: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a derived table that grows with the data, broadcasting it if small and salting hot keys otherwise.

    If ``large`` is expensive to compute, pass a cheaper table as ``keys_from`` to sample for its hot keys.
    """
    lookup_df = materialize(derived)
    if _measure_size_bytes(lookup_df) <= _get_broadcast_threshold(lookup_df):
        return large.join(broadcast(lookup_df), key, how)
    return _salted_join(
        large,
        lookup_df,
        key,
        how,
        _find_hot_keys(large if keys_from is None else keys_from, lookup_df, key),
    )


def join_sparse(
    large: DataFrame,
    derived: DataFrame,
    key: str,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join like ``join_lookup`` when most rows are unmatched. They skip the shuffle; ``large`` is read twice."""
    lookup_df = materialize(derived)
    if _measure_size_bytes(lookup_df) <= _get_broadcast_threshold(lookup_df):
        return large.join(broadcast(lookup_df), key, "left")
    candidates, unmatched = split_by_key_membership(large, lookup_df, key)
    hot_keys = _find_hot_keys(large if keys_from is None else keys_from, lookup_df, key)
    return _salted_join(candidates, lookup_df, key, "left", hot_keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys on either side to distribute their rows across tasks.

    Adaptive query execution alone is not enough: it relies on compressed sizes, which hide skew from near-identical
    rows, and it can't split the right side of a left join. Hot keys are detected by sampling the join key. Sampling
    is skipped if Spark will broadcast the right side anyway, and is not possible on a stream. See ``join_lookup``
    for ``keys_from``.
    """
    if left.isStreaming or estimated_bytes(right) <= _get_broadcast_threshold(right):
        return left.join(right, key, how)
    return _salted_join(
        left,
        right,
        key,
        how,
        _find_hot_keys(left if keys_from is None else keys_from, right, key),
    )


def compute_hot_key_salts(rows: DataFrame, key: str) -> DataFrame:
    """Return each hot key, including null, with the number of ``salts`` to distribute its rows across."""
    return _find_hot_keys(rows, rows.limit(0), key).selectExpr(
        f"_hot_key AS {key}", "_salts AS salts"
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str, hot: DataFrame
) -> DataFrame:
    """Join on key and salt. Rows on a hot key's larger side get one salt each; the other side is copied per salt."""
    if hot.isEmpty():
        return left.join(right, key, how)
    hot = broadcast_if_small(hot)

    def add_salt(rows: DataFrame, is_larger_side: Column) -> DataFrame:
        hash_cols = [
            name for name in rows.columns if name.endswith("line_no")
        ] or rows.columns
        row_salts = (
            when(isnull("_salts"), expr("array(0)"))
            .when(is_larger_side, array(pmod(F.hash(*hash_cols), "_salts")))
            .otherwise(expr("sequence(0, _salts - 1)"))
        )
        with_hot_keys = rows.join(hot, col(key).eqNullSafe(col("_hot_key")), "left")
        return with_hot_keys.withColumn("_salt", explode(row_salts)).drop(
            "_hot_key", "_salts"
        )

    left_is_larger = col("_mostly_left")
    salted_right = (
        add_salt(right, ~left_is_larger)
        .drop("_mostly_left")
        .withColumn("_met", lit(True))
    )
    joined = add_salt(left, left_is_larger).join(salted_right, [key, "_salt"], how)
    # A replicated left row is known to have matches, so drop any of its replicas that are unmatched.
    return joined.filter("_met OR _mostly_left IS NOT FALSE").drop(
        "_salt", "_met", "_mostly_left"
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Detect hot keys by sampling, and return each with its larger side and a salt count proportional to its rows."""
    keys = left.selectExpr(key, "1 AS lead").union(
        right.filter(f"{key} IS NOT NULL").selectExpr(key, "-1")
    )
    max_salts = max(
        _ENOUGH_SALTS,
        4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return materialize(
        keys.sample(_SAMPLED_SHARE, seed=0)
        .groupBy(key)
        .agg(
            (count("*") / _SAMPLED_SHARE).alias("_rows"),
            (F.sum("lead") >= 0).alias("_mostly_left"),
        )
        .filter(col("_rows") >= _HOT_KEY_ROWS)
        .selectExpr(
            f"{key} AS _hot_key",
            "_mostly_left",
            f"int(least(ceil(_rows / {_ROWS_PER_SALT}), {max_salts})) AS _salts",
        )
    )


def _measure_size_bytes(df: DataFrame) -> int:
    row_bytes = " + ".join(_field_size_expr(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"16 + coalesce(octet_length(to_json(`{field.name}`)), 0)"
