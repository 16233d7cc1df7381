"""Hash-bucket a store by ``rec_id`` so that an update reads and writes only the affected buckets."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from fieldobs.sources import filesystem
from fieldobs.sources.outputs import MOST_OPEN_FOLDERS, write_parquet
from fieldobs.sources.scratch import estimated_bytes

# Enough for a few gigabytes. Aim for one bucket per few hundred megabytes of expected data.
DEFAULT_BUCKETS = 16

# Up to this size, a shuffle costs less than the small files produced by writing without one.
_GATHERED_BYTES = 16 * 2**20


def recording_bucket(spark: SparkSession, store: str, buckets: int) -> Column:
    """Return each row's bucket ID, using the store's bucket count from ``resolve_bucket_count``."""
    return _bucket_id(resolve_bucket_count(spark, store, buckets))


def resolve_bucket_count(spark: SparkSession, store: str, buckets: int) -> int:
    """Return the store's bucket count. ``buckets`` is persisted on first use and ignored afterwards."""
    path = f"{store}/layout.json"
    if not filesystem.exists(spark, path):
        filesystem.publish_text(spark, path, json.dumps({"buckets": buckets}))
    return json.loads(filesystem.read_text(spark, path))["buckets"]


def collect_bucket_ids(rows: DataFrame) -> list[int]:
    return rows.agg(collect_set("bucket")).first()[0]


def should_write_without_shuffle(scan_df: DataFrame, buckets: int) -> bool:
    """Return whether to skip repartitioning by bucket, given the bucket count and the file scan's estimated size."""
    return buckets <= MOST_OPEN_FOLDERS and estimated_bytes(scan_df) > _GATHERED_BYTES


def write_bucketed(rows: DataFrame, path: str, buckets: int) -> None:
    """Overwrite ``path`` with a Parquet table partitioned as 'buckets=N/bucket=K', so the paths encode the layout."""
    bucketed_df = rows.withColumns(
        {"buckets": lit(buckets), "bucket": _bucket_id(buckets)}
    )
    write_parquet(bucketed_df.hint("rebalance", "bucket"), path, "buckets", "bucket")


def pruned_file_glob(keys_df: DataFrame, path: str) -> str:
    """Return a glob for files that may contain a ``rec_id`` in ``keys_df``, or ``path`` if the table is unbucketed."""
    spark = keys_df.sparkSession
    names = filesystem.sample_entry_names(spark, path)
    if len(names) != 1 or not names[0].startswith("buckets="):
        return path
    base_dir = f"{path.rstrip('/')}/{names[0]}"
    buckets = int(names[0].removeprefix("buckets="))
    existing = {
        name
        for name in filesystem.list_names(spark, base_dir)
        if name.startswith("bucket=")
    }
    required = {
        f"bucket={bucket}"
        for bucket in collect_bucket_ids(
            keys_df.withColumn("bucket", _bucket_id(buckets))
        )
    }
    # The glob must match at least one file so that Spark can infer the schema.
    return f"{base_dir}/{{{','.join(sorted(existing & required) or [min(existing)])}}}/*.parquet"


def _bucket_id(buckets: int) -> Column:
    return pmod(xxhash64("rec_id"), buckets).cast("int")
