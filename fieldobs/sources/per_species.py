"""CSV output partitioned by species slug. Species with the same slug share a partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fieldobs.functions.text import slug_to_folder_name
from fieldobs.sources import filesystem
from fieldobs.sources.delimited import read_options, write_options
from fieldobs.sources.outputs import (
    empty_dataframe,
    replacing,
    writing_folders,
    write_parallelism,
)

ROWS_PER_WRITER = 100_000

_PARTITION_PREFIX = "species="


def write_per_species(
    rows: DataFrame,
    path: str,
    order: Sequence[str] = (),
    *,
    species_rows: str = "1",
    rows_per_writer: int = ROWS_PER_WRITER,
    keep_others: bool = False,
) -> None:
    """Overwrite the partition for each ``slug``. Other partitions are preserved only if ``keep_others`` is set.

    Each partition is a single file unless the row count in the ``species_rows`` column exceeds ``rows_per_writer``.
    Such species are salted by input partition ID to spread them over as many tasks and files as needed.
    """
    num_partitions = write_parallelism(rows.sparkSession)
    salt = expr(f"spark_partition_id() % ceil({species_rows} / {rows_per_writer})")
    salted_df = rows.withColumns(
        {"species": slug_to_folder_name(), "_share": salt}
    ).repartition(num_partitions, "species", "_share")
    sorted_df = salted_df.drop("_share").sortWithinPartitions("species", *order)
    writer = replacing(sorted_df, path, keep_other_partitions=keep_others)
    with writing_folders(rows.sparkSession):
        writer.options(**write_options(",")).partitionBy("species").csv(path)


def list_species_outputs(spark: SparkSession, path: str) -> list[str]:
    """List the species partition values under ``path``, including partially written partitions."""
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in filesystem.list_names(spark, path)
        if name.startswith(_PARTITION_PREFIX)
    ]


def read_per_species(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all species partitions. Fields missing from a partially written file are read as null."""
    if not list_species_outputs(spark, path):
        return empty_dataframe(spark, schema)
    reader = spark.read.options(**read_options(",")).schema(schema)
    return reader.csv(path, enforceSchema=True, lineSep="\n", recursiveFileLookup=True)
