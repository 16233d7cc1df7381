"""Bloom filter pre-filtering, so that only rows a join or aggregation can affect are shuffled.

The filter is a size-bounded broadcast table of 64-bit words. It has no false negatives. False positives
become more frequent as it fills up, which costs time but does not affect results.
The input is scanned once for each side of the split, so it should be cheap to read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from fieldobs.sources.scratch import materialize

_KEYS_PER_WORD = 4
_MOST_WORDS = 2**21


def split_by_key_membership(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into (possibly in ``existing_df``, definitely absent). The key types must match."""
    return _split_by_hashes(rows, key, existing_df.select(xxhash64(key).alias("_hash")))


def split_possible_duplicates(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into (possibly duplicated, definitely unique), shuffling only the key hashes."""
    hash_counts = rows.groupBy(xxhash64(key).alias("_hash")).count()
    return _split_by_hashes(
        rows, key, materialize(hash_counts.filter("count > 1").select("_hash"))
    )


def _split_by_hashes(
    rows: DataFrame, key: str, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    num_words = min(hashes.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def word_index_sql(hash_expr: str) -> str:
        return f"pmod(shiftright({hash_expr}, 24), {num_words})"

    def bitmask_sql(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )

    filter_words = hashes.groupBy(expr(f"{word_index_sql('_hash')} AS _word")).agg(
        expr(f"bit_or({bitmask_sql('_hash')}) AS _bits")
    )
    bloom_filter = broadcast(materialize(filter_words))
    key_hash = f"xxhash64({key})"
    might_contain = expr(
        f"{word_index_sql(key_hash)} = _word AND (({bitmask_sql(key_hash)}) & ~_bits) = 0"
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
