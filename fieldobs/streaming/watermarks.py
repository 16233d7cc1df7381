"""Helpers for running stateful, watermarked streams and quarantining the late rows they drop."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, timestamp_micros, unix_micros

from fieldobs.plans.job import log
from fieldobs.sources.outputs import write_parquet
from fieldobs.streaming.arrivals import running

# Unless the session overrides these defaults, state is stored on executor disks so a backlog need not fit in memory.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count only appears in progress reports, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep both sides of a join in one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Spark's watermark starts in 1970 and would drop earlier rows, so event times are shifted forward by 2,000 years.
_EVENT_TIME_OFFSET_MICROS = 5 * 146_097 * 86_400 * 10**6

# How often a long-running stream is checked for dropped rows.
_CHECK_INTERVAL_SECONDS = 600


def with_watermark(df: DataFrame, column_name: str, delay_minutes: int) -> DataFrame:
    """Add ``event_time`` as ``column_name`` and watermark it with a delay of ``delay_minutes``."""
    # Spark drops a row that is exactly at the watermark, hence the extra millisecond.
    return df.withColumn(column_name, event_time()).withWatermark(
        column_name, f"{delay_minutes} minutes 1 millisecond"
    )


def event_time() -> Column:
    """Return the shifted arrival time used for watermarking. A row with a null arrival time is always late."""
    return timestamp_micros(
        coalesce(unix_micros("received_at") + _EVENT_TIME_OFFSET_MICROS, lit(0))
    )


def run_stateful_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    find_late_rows: Callable[[Column], dict[str, DataFrame]],
    output: str,
    interval: str | None,
    reconcile: bool,
) -> None:
    """Call ``process_batch`` on each micro-batch, refreshing the quarantine whenever rows may have been dropped.

    Spark only reports a count of late rows. ``find_late_rows`` takes the watermark and recovers them for each input by
    comparing source rows with processed rows. This is a full scan, so it runs only if rows may have been dropped or
    ``reconcile`` is set.
    """
    spark = stream.sparkSession
    for key, value in _STATE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    max_retained_reports = (
        int(spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")) - 1
    )
    with running(stream, process_batch, output, interval) as query:
        terminated, last_checked_at = False, ""
        while not terminated:
            terminated = query.awaitTermination(_CHECK_INTERVAL_SECONDS)
            reports = [
                report
                for report in query.recentProgress
                if report.timestamp > last_checked_at
            ]
            watermarks = [
                report.eventTime["watermark"]
                for report in reports
                if "watermark" in report.eventTime
            ]
            has_dropped_rows = any(
                state.numRowsDroppedByWatermark
                for report in reports
                for state in report.stateOperators
            )
            if watermarks and (
                reconcile or has_dropped_rows or len(reports) >= max_retained_reports
            ):
                _quarantine_late_rows(
                    find_late_rows(lit(watermarks[-1]).cast("timestamp")), output
                )
                reconcile = False
            last_checked_at = reports[-1].timestamp if reports else last_checked_at


def _quarantine_late_rows(late_rows: dict[str, DataFrame], output: str) -> None:
    for name, df in late_rows.items():
        path = f"{output}/quarantine/{name}"
        if count := write_parquet(df, path).count():
            log.warning(
                "%d rows came further out of order than allowed and are in %s",
                count,
                path,
            )
