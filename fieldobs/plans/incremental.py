"""Incremental batch loads that keep the observation table equal to a full ingest of all data received so far."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fieldobs import rules
from fieldobs.functions.predicates import confidence_at_least
from fieldobs.operators.joins import join_lookup, prefilter_by_keys
from fieldobs.operators.observations import (
    IDENTIFICATION_SOURCE_COLUMNS,
    RECORDING_SOURCE_COLUMNS,
    build_observations,
)
from fieldobs.operators.scaling import run_concurrently
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs, schemas
from fieldobs.sources.buckets import (
    DEFAULT_BUCKETS,
    collect_bucket_ids,
    should_write_without_shuffle,
    recording_bucket,
    resolve_bucket_count,
)
from fieldobs.sources.outputs import arranged_for, write_parquet
from fieldobs.sources.versioned import VersionedTable

_STORED = schemas.columns(
    schemas.OBSERVATIONS,
    line_no=schemas.BIGINT,
    batch=schemas.INT,
    recording_batch=schemas.INT,
    waiting=schemas.INT,
)

# Partition values (year, month, ``waiting``) for observations whose recording hasn't arrived yet.
_WAITING = (None, None, 1)

# Start dates of the yearly batches in the default backfill.
_BATCH_STARTS = ("2024-05-15", "2025-05-15")


class ObservationStore:
    """Observations partitioned by year and month, with an archive of source rows for later batches to join against.

    Matched rows are immutable, so a batch only appends files to the months it affects. The only partition ever
    rewritten is the one holding observations still waiting for their recording. Archived source rows are
    bucketed by recording, and a batch reads only the buckets it has rows for.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = resolve_bucket_count(spark, root, buckets)
        self.bucket = recording_bucket(spark, root, buckets)
        self.table = VersionedTable(
            spark, f"{root}/observations", _STORED, ["year", "month", "waiting"]
        )

    def observations(self) -> DataFrame:
        return self.table.read().select(*schemas.OBSERVATIONS.names)

    def summary(self) -> DataFrame:
        """Return total and unmatched observation counts and the last contributing batch per year and month."""
        return (
            self.table.read()
            .groupBy("year", "month")
            .agg(
                count("*").alias("observations"),
                F.sum("waiting").alias("without_recording"),
                expr("max(greatest(batch, recording_batch)) AS last_batch"),
            )
        )

    def load(
        self,
        batch: int,
        recordings: DataFrame,
        identifications: DataFrame,
        species_list: DataFrame,
    ) -> None:
        """Load one batch idempotently: a committed batch is skipped and an interrupted one is reprocessed."""
        committed_batches = self.table.batches
        if batch in committed_batches:
            log.info("Batch %d is loaded already", batch)
            return
        confident = identifications.filter(confidence_at_least(rules.INGEST_CONFIDENCE))
        exports = {
            "recordings": recordings.selectExpr("line_no", *RECORDING_SOURCE_COLUMNS),
            "identifications": confident.selectExpr(
                "line_no", *IDENTIFICATION_SOURCE_COLUMNS
            ),
        }
        all_recordings, all_identifications = run_concurrently(
            self.spark,
            lambda name: self._archive(name, exports[name], batch, committed_batches),
            exports,
        )
        new_observations = _build_new_observations(
            all_recordings, all_identifications, species_list, batch
        )

        unmatched = self.table.read([_WAITING])
        new_rec_ids = (
            all_recordings.filter(f"batch = {batch}").select("rec_id").distinct()
        )
        late_rec_ids = new_rec_ids.join(
            unmatched.select("rec_id").distinct(), "rec_id"
        ).withColumn("arrived", lit(True))
        if late_rec_ids.isEmpty():
            self.table.append(new_observations, batch=batch)
        else:
            still_unmatched = (
                join_lookup(unmatched, late_rec_ids, "rec_id", "left")
                .filter("arrived IS NULL")
                .drop("arrived")
            )
            self.table.replace(
                new_observations.unionByName(still_unmatched),
                partitions=[_WAITING],
                batch=batch,
            )

    def _archive(
        self, name: str, rows: DataFrame, batch: int, committed_batches: Collection[int]
    ) -> DataFrame:
        """Archive a batch's rows and return them together with the rows of all committed batches."""
        archive_dir = f"{self.root}/{name}"
        bucketed = rows.withColumn("bucket", self.bucket)
        with arranged_for(
            bucketed,
            ["bucket"],
            direct=should_write_without_shuffle(rows, self.buckets),
        ) as output_df:
            write_parquet(output_df, f"{archive_dir}/batch={batch}", "bucket")
        reader = self.spark.read.schema(
            schemas.columns(bucketed.schema, batch=schemas.INT)
        ).option("basePath", archive_dir)
        return reader.parquet(
            *(
                f"{archive_dir}/batch={batch_id}"
                for batch_id in (*committed_batches, batch)
            )
        )


@job
def run_batch_load(
    spark: SparkSession,
    *,
    recordings: str,
    identifications: str,
    species_list: str,
    store: str,
    batch: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Load one numbered batch of new export rows into an observation store and return its monthly summary."""
    observation_store = ObservationStore(spark, store, buckets)
    observation_store.load(
        batch,
        inputs.RECORDINGS.read(spark, recordings),
        inputs.IDENTIFICATIONS.read(spark, identifications),
        inputs.SPECIES_LIST.read(spark, species_list),
    )
    return observation_store.summary()


@job
def run_backfill(
    spark: SparkSession,
    *,
    recordings: str,
    identifications: str,
    species_list: str,
    store: str,
    batch_starts: Sequence[str] = _BATCH_STARTS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Backfill an observation store from full exports, split into batches by arrival time at the given UTC dates."""
    observation_store = ObservationStore(spark, store, buckets)
    exports = inputs.RECORDINGS.read(spark, recordings), inputs.IDENTIFICATIONS.read(
        spark, identifications
    )
    species_df = inputs.SPECIES_LIST.read(spark, species_list)
    start_dates = sorted(date.fromisoformat(day) for day in batch_starts)
    lower_bounds = [
        "true",
        *(f"received_at >= TIMESTAMP '{day}T00:00:00Z'" for day in start_dates),
        "false",
    ]
    for batch, (lower_bound, next_bound) in enumerate(pairwise(lower_bounds), 1):
        observation_store.load(
            batch,
            *(
                export.filter(f"{lower_bound} AND NOT {next_bound}")
                for export in exports
            ),
            species_df,
        )
    return observation_store.summary()


def incremental_observation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into an observation store in three batches and return its monthly summary."""
    dataset = Dataset(spark, data_dir)
    return run_backfill(
        spark,
        **dataset.paths(*OBSERVATION_INPUTS),
        store=dataset.scratch("observation_store"),
    )


def _build_new_observations(
    recordings: DataFrame,
    identifications: DataFrame,
    species_list: DataFrame,
    batch: int,
) -> DataFrame:
    """Left-join new identifications to all recordings, and add earlier identifications that match new recordings.

    The other side of each join is prefiltered by join key, so a batch shuffles little more than its own rows.
    """
    build = partial(
        build_observations,
        species_list=species_list,
        extra=["line_no", "batch"],
        recording_extra=["batch"],
    )
    is_new = col("batch") == batch

    def prefilter_archive(archive_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            archive_df.filter(col("bucket").isin(collect_bucket_ids(batch_df))),
            batch_df,
            "rec_id",
        )

    prior_identifications = prefilter_archive(
        identifications.filter(~is_new), recordings.filter(is_new)
    )
    late_matches = build(
        prefilter_by_keys(recordings.filter(is_new), prior_identifications, "rec_id"),
        prior_identifications,
    )
    new_observations = build(
        prefilter_archive(recordings, identifications.filter(is_new)),
        identifications.filter(is_new),
    )
    new_observations = new_observations.union(
        late_matches.filter("recording_batch IS NOT NULL")
    )
    return new_observations.withColumn("waiting", expr("int(recording_batch IS NULL)"))
