"""Export observations to an extract store, a biodiversity data bank or a database."""

from collections.abc import Mapping, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from fieldobs.operators.grid import find_busiest_square
from fieldobs.operators.observations import IDENTIFICATION_SOURCE_COLUMNS
from fieldobs.operators.occurrences import (
    flatten_occurrences,
    build_occurrence_documents,
)
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs, schemas
from fieldobs.sources.database import DatabaseTable
from fieldobs.sources.outputs import replacing, write_parquet, writing_folders
from fieldobs.sources.scratch import is_local_session

DATABASE_SETTINGS = "spark.fieldobs.database."

# Suppress the log file in the working directory and size the buffers for bulk inserts.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.checkpointInterval": "128000000",
    "derby.storage.logSwitchInterval": "16000000",
}

_SQUARES_PER_BAND = 10
_EXTRACT_STORE = schemas.columns(schemas.GRIDDED_OBSERVATIONS, band=schemas.INT)


@job
def run_extract_store(
    spark: SparkSession, *, gridded_observations: str, store: str
) -> DataFrame:
    """Write the gridded observations in a layout optimized for lookups by square or species.

    The data is partitioned into 100 km grid bands and sorted by species and square. A square lookup is pruned to
    one partition, and Parquet statistics skip the files and pages of other species and squares. A tiebreaker
    keeps the sort's range partitions balanced, spreading a skewed square or species across many files.
    """
    banded_df = inputs.GRIDDED_OBSERVATIONS.read(
        spark, gridded_observations
    ).selectExpr(
        "*",
        f"int(floor(n / {_SQUARES_PER_BAND})) AS band",
        "monotonically_increasing_id() AS tie",
    )
    sorted_df = banded_df.orderBy("band", "accepted_species", "n", "e", "tie").drop(
        "tie"
    )
    return write_parquet(sorted_df, store, "band").drop("band")


@job
def run_extract(
    spark: SparkSession,
    *,
    store: str,
    square: Sequence[int] | None = None,
    species: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read an extract store filtered by square (n, e), species or both. Defaults to the square with the most rows."""
    df = spark.read.schema(_EXTRACT_STORE).parquet(store)
    if square is None and species is None:
        square = find_busiest_square(df)
        df = df.filter(lit(square is not None))
    if square is not None:
        n, e = square
        df = df.filter(f"band = {n // _SQUARES_PER_BAND} AND n = {n} AND e = {e}")
    if species is not None:
        df = df.filter(col("accepted_species") == species)
    df = df.drop("band")
    return df if output is None else write_parquet(df, output)


@job
def run_occurrence_export(
    spark: SparkSession,
    *,
    recordings: str,
    identifications: str,
    species_list: str,
    output: str,
) -> DataFrame:
    """Write one JSON line per recording with nested occurrences, partitioned by year."""
    documents_df = build_occurrence_documents(
        inputs.RECORDINGS.read(spark, recordings),
        inputs.IDENTIFICATIONS.read(spark, identifications),
        inputs.SPECIES_LIST.read(spark, species_list),
    ).withColumn("year", year("date"))
    with writing_folders(spark):
        replacing(documents_df, output).partitionBy("year").json(output)
    return spark.read.json(output, schema=documents_df.schema)


@job
def run_database_upload(
    spark: SparkSession,
    *,
    observations: str,
    url: str,
    table: str = "observations",
    connections: int = 8,
) -> DataFrame:
    """Upsert observations into a database table without duplicating identifications.

    An identification's new rows replace its existing ones, such as a row loaded before its recording arrived. Only
    the recording dates that have changed since their last upload are sent.

    Credentials are read from the spark.fieldobs.database.user and spark.fieldobs.database.password settings.
    """
    target = DatabaseTable(spark, url, table, _get_credentials(spark), connections)
    return _upload_observations(inputs.OBSERVATIONS.read(spark, observations), target)


def square_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extract store and return all rows for the square with the most observations."""
    data = Dataset(spark, data_dir)
    run_extract_store(
        spark,
        gridded_observations=data.store_gridded(["*"]),
        store=data.scratch("extract_store"),
    )
    return run_extract(spark, store=data.scratch("extract_store")).select(
        "n",
        "e",
        "rec_id",
        "result_id",
        "date",
        "lat",
        "lon",
        "accepted_species",
        "identifier",
        "prediction",
    )


def occurrence_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export occurrence documents for a biodiversity data bank and return one row per recording and species."""
    data = Dataset(spark, data_dir)
    documents_df = run_occurrence_export(
        spark, **data.paths(*OBSERVATION_INPUTS), output=data.scratch("occurrences")
    )
    return flatten_occurrences(documents_df)


def database_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations as they read back from the database in spark.fieldobs.database.url after an upload.

    A local session that names no database gets a new embedded one, which only its own process can see.
    """
    data = Dataset(spark, data_dir)
    if url := spark.conf.get(f"{DATABASE_SETTINGS}url", None):
        table = DatabaseTable(spark, url, "observations", _get_credentials(spark))
    else:
        table = DatabaseTable(
            spark,
            embedded_database_url(spark, data.scratch("database")),
            "observations",
            connections=2,
        )
    return _upload_observations(data.observations(), table)


def embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Configure embedded Derby in Spark's JVM and return the JDBC URL of a database in a local folder."""
    if not is_local_session(spark):
        raise RuntimeError(
            f"Set {DATABASE_SETTINGS}url to a database that all executors can reach"
        )
    for name, value in _DERBY_SETTINGS.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    return f"jdbc:derby:{urlparse(folder).path};create=true"


def _upload_observations(observations: DataFrame, table: DatabaseTable) -> DataFrame:
    log.info(
        "Sent %d rows to %s",
        table.merge(observations, record=IDENTIFICATION_SOURCE_COLUMNS, batch="date"),
        table.name,
    )
    return table.read()


def _get_credentials(spark: SparkSession) -> Mapping[str, str]:
    settings = {
        name: spark.conf.get(DATABASE_SETTINGS + name, None)
        for name in ("user", "password")
    }
    return {name: value for name, value in settings.items() if value is not None}
