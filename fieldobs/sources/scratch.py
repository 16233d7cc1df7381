"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldobs.sources.outputs import writing_folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without naming one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not is_local_session(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fieldobs-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/fieldobs-{purpose}-{uuid.uuid4().hex}"


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is close for a file scan but far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result isn't recomputed downstream or lost with an executor."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if estimated_bytes(checkpointed_df) < 2**63:
        return checkpointed_df
    # Checkpoints inherit size estimates and joins multiply them, so in a loop the number of digits would double
    # until planning fails. Rebuild the DataFrame without the estimate, which doesn't hurt the query plan.
    spark = rows.sparkSession
    rdd = checkpointed_df._jdf.queryExecution().toRdd()
    schema = checkpointed_df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame and delete its shuffle files immediately. ``rows`` must not be reused."""
    checkpointed_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large tables that benefit from column pruning or predicate pushdown."""
    path = scratch_folder(rows.sparkSession, "table")
    with writing_folders(rows.sparkSession):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
