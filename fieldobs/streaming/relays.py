"""Append-only streaming jobs that enrich identifications, join them to recordings, or deduplicate them."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from fieldobs import rules
from fieldobs.functions.predicates import confidence_at_least
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.joins import broadcast_if_small, compute_hot_key_salts
from fieldobs.operators.scaling import repartition_scan
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset
from fieldobs.plans.job import job
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.outputs import read_output, write_parquet
from fieldobs.sources.schemas import (
    BIGINT,
    DOUBLE,
    GRIDDED_OBSERVATIONS,
    INT,
    TEXT,
    TIMESTAMP,
    columns,
)
from fieldobs.sources.scratch import materialize
from fieldobs.sources.shipping import ship_package
from fieldobs.streaming.arrivals import (
    read_export_snapshot,
    read_confident_identifications,
    for_each_batch,
    build_batch_observations,
    read_arrivals,
)
from fieldobs.streaming.watermarks import (
    event_time,
    run_stateful_stream,
    with_watermark,
)

STREAMED_OBSERVATIONS = columns(
    GRIDDED_OBSERVATIONS,
    line_no=BIGINT,
    received_at=TIMESTAMP,
    recording_line_no=BIGINT,
)
DELIVERIES = columns(
    **{c.name: c.dataType for c in inputs.IDENTIFICATIONS.schema if c.name != "line_no"}
)
PAIRS = columns(
    line_no=BIGINT,
    recording_line_no=BIGINT,
    rec_id=TEXT,
    species=TEXT,
    user_anon=TEXT,
    lag_seconds=BIGINT,
)

# Width of a join time bucket, in wait periods. A recording near a boundary is replicated into the adjacent bucket.
_WAITS_PER_SLOT = 8

# Epoch seconds of the sentinel row that a final run adds to both streams to advance the watermark past all real rows.
_END_OF_TIME = 10**12


@job
def run_stream_ingest(
    spark: SparkSession,
    *,
    identifications: str,
    recordings: str,
    species_list: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append gridded observations for incoming identifications. Their recordings must already be available."""

    def append_batch(batch_df: DataFrame, batch: int) -> None:
        observations = build_batch_observations(
            repartition_scan(batch_df, batch_df.columns), recordings, species_list
        )
        _write_batch(with_grid_square(observations), output, batch)

    stream = read_confident_identifications(
        spark, identifications, rules.INGEST_CONFIDENCE, files_per_batch
    )
    for_each_batch(stream, append_batch, output, interval)
    return read_output(spark, f"{output}/rows", STREAMED_OBSERVATIONS)


@job
def run_stream_deduplication(
    spark: SparkSession,
    *,
    identifications: str,
    output: str,
    disorder_minutes: int = 60,
    reconcile: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate identifications and append them unchanged. Re-sent rows are dropped; re-scored rows are kept.

    Duplicates have the same arrival time, so a row's state is evicted once the stream advances past it by more than
    ``disorder_minutes``. New rows behind the watermark go to the output's quarantine. After a killed run, set
    ``reconcile`` to check for late rows even if the current run drops none.
    """
    ship_package(spark)
    stream = read_arrivals(
        spark, inputs.IDENTIFICATIONS, identifications, files_per_batch
    )
    keyed = stream.select(*DELIVERIES.names, _delivery_digest())
    locally_deduplicated = keyed.mapInArrow(_deduplicate_before_shuffle, keyed.schema)
    deduplicated = with_watermark(
        locally_deduplicated, "arrived_at", disorder_minutes
    ).dropDuplicates(["digest", "arrived_at"])

    def append_batch(rows: DataFrame, batch: int) -> None:
        _write_batch(rows.select(*DELIVERIES.names), output, batch)

    def find_late_rows(watermark: Column) -> dict[str, DataFrame]:
        candidates = read_export_snapshot(
            spark, inputs.IDENTIFICATIONS, identifications
        ).filter(event_time() <= watermark)
        first_rows = candidates.groupBy(_delivery_digest()).agg(
            min_by(struct("*"), "line_no").alias("first")
        )
        emitted = read_output(spark, f"{output}/rows", DELIVERIES).select(
            _delivery_digest()
        )
        return {
            "identifications": first_rows.join(emitted, "digest", "left_anti").select(
                "first.*"
            )
        }

    run_stateful_stream(
        deduplicated, append_batch, find_late_rows, output, interval, reconcile
    )
    return read_output(spark, f"{output}/rows", DELIVERIES)


@job
def run_stream_matching(
    spark: SparkSession,
    *,
    identifications: str,
    recordings: str,
    output: str,
    wait_hours: int = 24,
    disorder_minutes: int = 60,
    final: bool = False,
    reconcile: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join confident identifications to recordings that arrive up to ``wait_hours`` before or after them.

    An unmatched identification is appended with null recording columns once both streams pass its join window.
    Setting ``final`` marks the end of input and flushes the buffered rows. The slower stream determines the
    watermark, so one can run far ahead of the other. Rows behind the watermark go to the output's quarantine. After a
    killed run, set ``reconcile`` to check for late rows even if the current run drops none.
    """
    if final and interval:
        raise ValueError(
            "A final run takes what has arrived and ends, so it has no interval"
        )
    sentinel_path = f"{output}/control/final.json"
    is_finalized = filesystem.exists(spark, sentinel_path)
    if is_finalized and not final:
        raise ValueError(f"{output} has had its final run, so it takes no further rows")
    ship_package(spark)
    paths = {"identifications": identifications, "recordings": recordings}
    min_confidence = rules.INGEST_CONFIDENCE
    identifications_df, recordings_df = (
        read_arrivals(spark, inputs.INPUTS_BY_NAME[name], path, files_per_batch)
        for name, path in paths.items()
    )
    salts = _load_or_create_salts(spark, identifications, output, wait_hours)
    identifications_df, recordings_df = (
        rows.union(spark.readStream.schema(rows.schema).json(f"{output}/control"))
        for rows in (
            identifications_df.filter(confidence_at_least(min_confidence)),
            recordings_df,
        )
    )
    joined = _joined(
        identifications_df, recordings_df, salts, wait_hours, disorder_minutes
    )

    def append_batch(rows: DataFrame, batch: int) -> None:
        rows = materialize(rows).filter(
            f"coalesce(heard_at, made_at) < timestamp_seconds({_END_OF_TIME})"
        )
        _write_batch(
            rows.selectExpr("*", "inline(lines)").select(*PAIRS.names), output, batch
        )
        write_parquet(
            rows.filter("heard_at IS NULL").select("recording_line_no"),
            f"{output}/expired/batch={batch}",
        )

    def find_late_rows(watermark: Column) -> dict[str, DataFrame]:
        emitted = read_output(spark, f"{output}/rows", PAIRS).union(
            read_output(spark, f"{output}/expired", PAIRS)
        )
        late_rows = {}
        for name, side, key in zip(
            paths, ("left", "right"), ("line_no", "recording_line_no")
        ):
            state = spark.read.load(f"{output}/checkpoint", "statestore", joinSide=side)
            buffered = state.selectExpr(
                "inline(value.lines)" if side == "left" else "value.*"
            ).select(key)
            candidates = read_export_snapshot(
                spark, inputs.INPUTS_BY_NAME[name], paths[name]
            ).filter(event_time() <= watermark)
            late_rows[name] = candidates.join(
                buffered.union(emitted.select(key)).distinct().toDF("line_no"),
                "line_no",
                "anti",
            )
        return late_rows | {
            "identifications": late_rows["identifications"].filter(
                confidence_at_least(min_confidence)
            )
        }

    run_stateful_stream(
        joined, append_batch, find_late_rows, output, interval, reconcile
    )
    if final and not is_finalized:
        filesystem.publish_text(
            spark, sentinel_path, json.dumps({"received_at": _END_OF_TIME})
        )
        run_stateful_stream(
            joined, append_batch, find_late_rows, output, interval, reconcile=False
        )
    return read_output(spark, f"{output}/rows", PAIRS)


def stream_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all identifications and return the gridded observations, each appended exactly once."""
    dataset = Dataset(spark, data_dir)
    observations = run_stream_ingest(
        spark,
        **dataset.paths(*OBSERVATION_INPUTS),
        output=dataset.scratch("observations"),
    )
    keys = ["line_no", "recording_line_no", "result_id", "rec_id"]
    return observations.select(
        *keys,
        "user_anon",
        "date",
        "prediction",
        "accepted_species",
        "identifier",
        "n",
        "e",
    )


def stream_deduplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all identifications and return them with re-sent duplicates removed."""
    dataset = Dataset(spark, data_dir)
    return run_stream_deduplication(
        spark,
        **dataset.paths("identifications"),
        output=dataset.scratch("identifications"),
    )


def stream_match_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join confident identifications to the recordings that arrived within a day of them."""
    dataset = Dataset(spark, data_dir)
    return run_stream_matching(
        spark,
        **dataset.paths("identifications", "recordings"),
        output=dataset.scratch("pairs"),
        final=True,
    )


def _delivery_digest() -> Column:
    """Return the row hash used as the deduplication key. Adding zero normalizes -0.0 to 0.0."""
    values = {
        c.name: col(c.name) + 0.0 if c.dataType == DOUBLE else col(c.name)
        for c in DELIVERIES
    }
    values["received_at"] = unix_micros("received_at")
    serialized = to_json(struct(*(value.alias(name) for name, value in values.items())))
    return unhex(sha2(serialized, 256)).alias("digest")


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, since the shuffle sends all duplicates of a row to one task."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))


def _collect_lines_per_batch(df: DataFrame) -> DataFrame:
    """Collect ``line``, the last column, into a ``lines`` array, grouping each Arrow batch by the other columns."""
    group_keys = df.drop("line").columns

    def collect_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(group_keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            for groups in (
                indexed.group_by(group_keys, use_threads=False)
                .aggregate([("place", "list")])
                .to_batches()
            ):
                row_indices = groups["place_list"]
                lines = pa.ListArray.from_arrays(
                    row_indices.offsets, batch["line"].take(row_indices.values)
                )
                yield groups.select(group_keys).append_column("lines", lines)

    return df.mapInArrow(
        collect_lines,
        df.selectExpr(*group_keys, "array(line) AS lines").schema.toNullable(),
    )


def _load_or_create_salts(
    spark: SparkSession, identifications: str, output: str, wait_hours: int
) -> DataFrame:
    """Return the first run's hot-key salts. State keys depend on them and on ``wait_hours``, so neither can change."""
    wait_hours_path = f"{output}/control/_wait_hours"
    salts_path = f"{output}/hot_recordings"
    if not filesystem.exists(spark, wait_hours_path):
        write_parquet(
            compute_hot_key_salts(
                read_export_snapshot(spark, inputs.IDENTIFICATIONS, identifications),
                "rec_id",
            ),
            salts_path,
        )
        filesystem.publish_text(spark, wait_hours_path, str(wait_hours))
    if (
        stored_wait_hours := int(filesystem.read_text(spark, wait_hours_path))
    ) != wait_hours:
        raise ValueError(
            f"{output} was begun with a wait of {stored_wait_hours} hours; another wait needs another output"
        )
    return broadcast_if_small(
        read_output(spark, salts_path, columns(rec_id=TEXT, salts=INT))
    )


def _joined(
    identifications_df: DataFrame,
    recordings_df: DataFrame,
    salts: DataFrame,
    wait_hours: int,
    disorder_minutes: int,
) -> DataFrame:
    """Return the full outer join of both streams, adding a time bucket and salt to the join key to limit skew.

    Identifications are not replicated, so each is emitted as unmatched at most once. Spark's state store treats null
    keys as equal, so a row with a null ``rec_id`` gets a unique key that never matches. State overhead is per row, so
    identifications with the same recording and arrival time, and thus the same matches, share a state row as ``lines``.
    """
    wait_micros = wait_hours * 3600 * 10**6

    def join_key_expr(side: str) -> str:
        return (
            f"coalesce('+' || rec_id, concat_ws(' ', '{side}', line_no)) AS {side}_key"
        )

    def time_bucket_expr(offset_micros: int) -> str:
        return f"(coalesce(unix_micros(received_at), 0) + {offset_micros}L) DIV {_WAITS_PER_SLOT * wait_micros + 1}L"

    identifications_df = identifications_df.join(salts, "rec_id", "left").selectExpr(
        *("rec_id", "received_at", join_key_expr("heard")),
        "pmod(hash(line_no), coalesce(salts, 1)) AS heard_salt",
        "struct(line_no, species) AS line",
    )
    identifications_df = _collect_lines_per_batch(identifications_df).withColumn(
        "heard_slot", expr(time_bucket_expr(0))
    )
    recordings_df = (
        recordings_df.join(salts, "rec_id", "left")
        .withColumn(
            "made_slot",
            expr(
                f"explode(sequence({time_bucket_expr(-wait_micros)}, {time_bucket_expr(wait_micros)}))"
            ),
        )
        .selectExpr(
            *(
                "line_no AS recording_line_no",
                "user_anon",
                "received_at",
                join_key_expr("made"),
                "made_slot",
            ),
            "explode(sequence(0, coalesce(salts, 1) - 1)) AS made_salt",
        )
    )
    identifications_df = with_watermark(
        identifications_df, "heard_at", disorder_minutes
    ).withColumnRenamed("received_at", "heard_time")
    recordings_df = with_watermark(
        recordings_df, "made_at", disorder_minutes
    ).withColumnRenamed("received_at", "made_time")
    keys_match = expr(
        "heard_key = made_key AND heard_slot = made_slot AND heard_salt = made_salt"
    )
    lag_micros = unix_micros("heard_time") - unix_micros("made_time")
    # The range condition lets Spark evict state. Spark counts days in local time, so the range is padded for DST.
    join_window = f"INTERVAL {wait_hours + 2} HOURS"
    within_window = expr(
        f"made_at >= heard_at - {join_window} AND made_at <= heard_at + {join_window}"
    )
    joined = identifications_df.join(
        recordings_df,
        keys_match & within_window & (F.abs(lag_micros) <= wait_micros),
        "full",
    )
    return joined.withColumn("lag_seconds", floor(lag_micros / 10**6))


def _write_batch(rows: DataFrame, output: str, batch: int) -> None:
    """Write a micro-batch to its own directory, so that a retry overwrites it idempotently."""
    write_parquet(rows, f"{output}/rows/batch={batch}")
