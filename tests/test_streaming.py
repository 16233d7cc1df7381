"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from fieldobs.operators import joins
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.observations import build_observations
from fieldobs.plans.dataset import ATLAS_INPUTS, Dataset
from fieldobs.plans.updates import run_recording_bucketing
from fieldobs.sources import inputs
from fieldobs.sources.buckets import pruned_file_glob
from fieldobs.streaming import live_tables, live_tables_sql, relays, relays_sql
from fieldobs.streaming.arrivals import (
    read_confident_identifications,
    build_batch_observations,
    read_arrivals,
)
from tests.building import (
    NOON,
    make_arrow_table,
    make_dataframe,
    settings,
    write_tables,
)
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.delivering import to_delimited_text

STATIC_INPUTS = ("recordings", "species_list")


class Inbox:
    """A streaming source directory that receives export files in order."""

    def __init__(self, base_dir: Path, name: str):
        self.path = base_dir / f"{name}.parquet"
        self.path.mkdir()
        self.files = 0

    def deliver(self, table: pa.Table) -> None:
        self.files += 1
        staging_path = self.path / ".draft"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (self.files, self.files))
        staging_path.rename(self.path / f"{self.files}.parquet")


def split_input(
    data_dir: Path, name: str, sort_columns: list[str], num_parts: int = 4
) -> list[pa.Table]:
    table = pq.read_table(data_dir / f"{name}.parquet").sort_by(
        [(column, "ascending") for column in sort_columns]
    )
    return [
        table[start:end]
        for start, end in pairwise(
            len(table) * i // num_parts for i in range(num_parts + 1)
        )
    ]


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def drain_stream(stream_df: DataFrame, output_dir: Path) -> DataFrame:
    """Process all available input and return the output as a batch DataFrame."""
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer.start(f"{output_dir}/rows").awaitTermination()
    return stream_df.sparkSession.read.parquet(f"{output_dir}/rows")


def run_with_restart(
    job: Callable[..., DataFrame],
    name: str,
    parts: list[pa.Table],
    paths: Mapping[str, str],
    base_dir: Path,
) -> DataFrame:
    inbox = Inbox(base_dir, name)
    job_kwargs = {
        **paths,
        name: str(inbox.path),
        "output": str(base_dir / "out"),
        "files_per_batch": 1,
    }
    for part in parts[:2]:
        inbox.deliver(part)
    job(**job_kwargs)
    delete_last_commit(base_dir / "out")
    for part in parts[2:]:
        inbox.deliver(part)
    return job(**job_kwargs)


@pytest.mark.parametrize(
    ("job", "statement", "name", "others", "in_arrival_order"),
    [
        (
            relays.run_stream_ingest,
            relays_sql.STREAM_INGEST_OBSERVATIONS,
            "identifications",
            STATIC_INPUTS,
            False,
        ),
        (
            relays.run_stream_deduplication,
            relays_sql.STREAM_DEDUPLICATE_RESULTS,
            "identifications",
            (),
            True,
        ),
        (
            live_tables.run_stream_daily_counts,
            live_tables_sql.STREAM_DAILY_SPECIES_COUNTS,
            "identifications",
            STATIC_INPUTS,
            False,
        ),
        (
            live_tables.run_stream_hex_density,
            live_tables_sql.STREAM_HEX_DENSITY,
            "identifications",
            (*STATIC_INPUTS, "boundaries"),
            False,
        ),
        (
            live_tables.run_stream_atlas_alerts,
            live_tables_sql.STREAM_ATLAS_ALERTS,
            "identifications",
            STATIC_INPUTS + ATLAS_INPUTS,
            True,
        ),
        (
            live_tables.run_stream_outings,
            live_tables_sql.STREAM_USER_OUTINGS,
            "recordings",
            (),
            False,
        ),
    ],
    ids=["ingest", "deduplication", "daily counts", "hexagons", "alerts", "outings"],
)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    spark, awkward_data, tmp_path, job, statement, name, others, in_arrival_order
):
    parts = split_input(
        awkward_data,
        name,
        ["received_at", "line_no"] if in_arrival_order else ["line_no"],
        3,
    )
    job_kwargs = {"spark": spark, **Dataset(spark, awkward_data).paths(*others)}
    expected = run_sql(statement, awkward_data)
    assert_same_rows(
        run_with_restart(job, name, parts, job_kwargs, tmp_path).select(
            *expected.column_names
        ),
        expected,
    )


def test_stream_join_matches_reference_sql_across_restarts(
    spark, awkward_data, tmp_path
):
    inboxes = {
        name: Inbox(tmp_path, name) for name in ("identifications", "recordings")
    }
    tables = {name: pq.read_table(awkward_data / f"{name}.parquet") for name in inboxes}
    paths = {
        **{name: str(inbox.path) for name, inbox in inboxes.items()},
        "output": str(tmp_path / "out"),
    }
    arrival_times = pc.unique(tables["recordings"]["received_at"]).sort()

    def deliver_time_range(start: int, end: int) -> None:
        for name, table in tables.items():
            inboxes[name].deliver(
                table.filter(pc.is_in(table["received_at"], arrival_times[start:end]))
            )

    deliver_time_range(0, 4)
    partial_df = relays.run_stream_matching(spark, **paths)
    assert not partial_df.filter("recording_line_no IS NULL").isEmpty()

    deliver_time_range(4, 6)
    relays.run_stream_matching(spark, **paths)
    delete_last_commit(tmp_path / "out")
    deliver_time_range(6, len(arrival_times))
    final_df = relays.run_stream_matching(spark, **paths, final=True)
    assert_same_rows(
        final_df, run_sql(relays_sql.STREAM_MATCH_RECORDINGS, awkward_data)
    )
    with pytest.raises(ValueError, match="final run"):
        relays.run_stream_matching(spark, **paths)


@pytest.mark.parametrize(
    "recordings",
    [[], [{"rec_id": "other"}]],
    ids=["no recordings ever", "no further rows"],
)
def test_final_run_flushes_buffered_rows_without_new_input(spark, tmp_path, recordings):
    ident_inbox = Inbox(tmp_path, "identifications")
    rec_inbox = Inbox(tmp_path, "recordings")
    paths = {
        "identifications": str(ident_inbox.path),
        "recordings": str(rec_inbox.path),
        "output": str(tmp_path / "out"),
    }
    ident_inbox.deliver(
        make_arrow_table("identifications", [{}, {"rec_id": ""}, {"rec_id": None}])
    )
    if recordings:
        rec_inbox.deliver(make_arrow_table("recordings", recordings))
    assert relays.run_stream_matching(spark, **paths).isEmpty()
    flushed_df = relays.run_stream_matching(spark, **paths, final=True)
    assert sorted_rows(flushed_df, "line_no", "recording_line_no", "species") == [
        (n, None, "Avis una") for n in (1, 2, 3)
    ]


def test_batch_operators_support_streaming_input(spark, awkward_data, tmp_path):
    dataset = Dataset(spark, awkward_data)
    stream_df = read_arrivals(
        spark, inputs.IDENTIFICATIONS, *dataset.paths("identifications").values()
    )
    gridded_df = with_grid_square(
        build_observations(
            dataset.table("recordings"), stream_df, dataset.table("species_list")
        )
    )
    assert_same_rows(drain_stream(gridded_df, tmp_path), dataset.gridded())


def write_inbox_csv(base_dir: Path, *records: Mapping[str, str]) -> str:
    """Write one identifications CSV without quoting or escaping fields, and return its directory."""
    column_names = inputs.IDENTIFICATIONS.schema.names
    lines = [
        column_names,
        *([record.get(name, "") for name in column_names] for record in records),
    ]
    (base_dir / "in").mkdir()
    (base_dir / "in/first.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    return str(base_dir / "in")


# The records are deliberately corrupted.
@pytest.mark.parametrize(
    "records",
    [
        [{"species": '"open'}],
        [{"received_at": '"2024-05-01'}],
        [{"species": '"open'}, {"species": '"closed"'}],
        [{"species": "one,too many"}],
    ],
    ids=[
        "unclosed quote",
        "in the last field",
        "closed by the next record",
        "surplus field",
    ],
)
def test_malformed_csv_record_fails_stream_and_reports_filename(
    spark, tmp_path, records
):
    input_dir = write_inbox_csv(tmp_path, *records, {"prediction": "0.9"})
    with pytest.raises(StreamingQueryException, match="first.csv"):
        drain_stream(
            read_confident_identifications(
                spark, input_dir, 0.7, files_per_batch=None
            ).select("prediction"),
            tmp_path,
        )


def test_csv_stream_matches_batch_read(spark, tmp_path):
    input_dir = write_inbox_csv(
        tmp_path,
        {
            "line_no": "1",
            "prediction": "nan",
            "isseen": "t",
            "received_at": "2024-05-01 12:00:00",
        },
        {
            "line_no": "2",
            "prediction": "n/a",
            "species": '""',
            "feedback": '"said ""no"",\ntwice"',
        },
    )
    streamed_df = drain_stream(
        read_arrivals(spark, inputs.IDENTIFICATIONS, input_dir), tmp_path
    )
    assert_same_rows(streamed_df, inputs.IDENTIFICATIONS.read(spark, input_dir))


def test_deduplication_reads_csv_and_preserves_values(spark, tmp_path):
    rows = [{}, {}, {"song_start": -0.0}, {"received_at": NOON + timedelta(days=2)}]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(
        to_delimited_text(make_arrow_table("identifications", rows).to_pylist())
    )
    deduplicated_df = relays.run_stream_deduplication(
        spark, identifications=str(tmp_path / "in"), output=str(tmp_path / "out")
    )
    assert_same_rows(
        deduplicated_df,
        make_arrow_table("identifications", rows[1:]).drop_columns("line_no"),
    )
    assert {str(value) for (value,) in sorted_rows(deduplicated_df, "song_start")} == {
        "3.0",
        "-0.0",
    }


def read_state_store(spark, output_dir: Path, **options: str) -> DataFrame:
    return spark.read.load(f"{output_dir}/checkpoint", "statestore", **options)


@pytest.mark.parametrize(
    ("job", "sides"),
    [
        (relays.run_stream_deduplication, {"identifications": "none"}),
        (
            relays.run_stream_matching,
            {"identifications": "left", "recordings": "right"},
        ),
    ],
    ids=["deduplication", "matching"],
)
def test_quarantines_row_two_hours_late_and_evicts_expired_state(
    spark, tmp_path, caplog, job, sides
):
    inboxes = {name: Inbox(tmp_path, name) for name in sides}
    for offsets in ([0], [-1], [-60, -120, 5 * 24 * 60]):
        rows = [
            {
                "line_no": offset,
                "rec_id": str(offset),
                "received_at": NOON + timedelta(minutes=offset),
            }
            for offset in offsets
        ]
        for name, inbox in inboxes.items():
            inbox.deliver(make_arrow_table(name, rows))
    output_dir = tmp_path / "out"
    output_df = job(
        spark,
        **{name: str(inbox.path) for name, inbox in inboxes.items()},
        output=str(output_dir),
        files_per_batch=1,
    )
    assert sorted_rows(output_df, "rec_id") == [("-1",), ("-60",), ("0",), ("7200",)]
    assert "1 rows came further out of order" in caplog.text
    for name, side in sides.items():
        assert sorted_rows(
            spark.read.parquet(f"{output_dir}/quarantine/{name}"), "line_no", "rec_id"
        ) == [(-120, "-120")]
        state_keys_df = read_state_store(spark, output_dir, joinSide=side).selectExpr(
            "key.*"
        )
        assert state_keys_df.select(state_keys_df.columns[0]).distinct().count() == 1


def test_reconciliation_does_not_quarantine_buffered_or_expired_unmatched_rows(
    spark, tmp_path
):
    paths = {"output": str(tmp_path / "out")}
    for name in ("identifications", "recordings"):
        inbox = Inbox(tmp_path, name)
        paths[name] = str(inbox.path)
        rows = [
            {"rec_id": name, "received_at": NOON + timedelta(hours=hours)}
            for hours in (0, 100, 110)
        ]
        inbox.deliver(
            make_arrow_table(
                name,
                [*rows, {"rec_id": None}, {"rec_id": "undated", "received_at": None}],
            )
        )
    output_df = relays.run_stream_matching(spark, **paths, reconcile=True)
    assert sorted_rows(output_df, "line_no", "recording_line_no") == [
        (1, None),
        (4, None),
    ]
    assert (
        sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine/*"), "rec_id")
        == [("undated",)] * 2
    )
    with pytest.raises(ValueError, match="wait of 24 hours"):
        relays.run_stream_matching(spark, **paths, wait_hours=48)


def test_simultaneous_identifications_share_state_row_and_are_emitted_separately(
    spark, tmp_path
):
    ident_inbox = Inbox(tmp_path, "identifications")
    rec_inbox = Inbox(tmp_path, "recordings")
    paths = {
        "identifications": str(ident_inbox.path),
        "recordings": str(rec_inbox.path),
        "output": str(tmp_path / "out"),
    }
    later_row = {"species": "b", "received_at": NOON + timedelta(seconds=5)}
    ident_inbox.deliver(
        make_arrow_table(
            "identifications",
            [{"species": "a"}, later_row, {"species": None}, {"species": "a"}],
        )
    )
    relays.run_stream_matching(spark, **paths)
    assert read_state_store(spark, tmp_path / "out", joinSide="left").count() == 2
    rec_inbox.deliver(make_arrow_table("recordings", [{"line_no": 7}]))
    matched_rows = sorted_rows(
        relays.run_stream_matching(spark, **paths), "line_no", "species", "lag_seconds"
    )
    assert matched_rows == [(1, "a", 0), (2, "b", 5), (3, None, 0), (4, "a", 0)]


def test_rows_with_extreme_timestamps_are_not_dropped(spark, tmp_path):
    timestamps = [
        NOON.replace(year=1900),
        datetime.fromtimestamp(0, UTC),
        NOON,
        NOON.replace(year=9999),
    ]
    rows = [{"received_at": timestamp} for timestamp in timestamps]
    data_dir = write_tables(tmp_path, identifications=rows * 2, recordings=rows[1:3])
    assert_same_rows(
        relays.stream_match_recordings(spark, data_dir),
        run_sql(relays_sql.STREAM_MATCH_RECORDINGS, data_dir),
    )
    assert relays.stream_deduplicate_results(spark, data_dir).count() == len(timestamps)


def test_hot_key_state_is_spread_across_partitions_and_joins_late_recording(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_HOT_KEY_ROWS", 1000)
    ident_inbox = Inbox(tmp_path, "identifications")
    rec_inbox = Inbox(tmp_path, "recordings")
    paths = {
        "identifications": str(ident_inbox.path),
        "recordings": str(rec_inbox.path),
        "output": str(tmp_path / "out"),
    }
    ident_inbox.deliver(make_arrow_table("identifications", [{}] * 8000))
    relays.run_stream_matching(spark, **paths)
    partition_counts_df = (
        read_state_store(spark, tmp_path / "out", joinSide="left")
        .groupBy("partition_id")
        .count()
    )
    assert max(sorted_rows(partition_counts_df, "count")) < (4000,)
    rec_inbox.deliver(make_arrow_table("recordings", [{"line_no": 7}]))
    matched_df = relays.run_stream_matching(spark, **paths)
    assert sorted_rows(matched_df, "line_no", "recording_line_no") == [
        (line_no, 7) for line_no in range(1, 8001)
    ]


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_stream_resolves_columns_by_name_and_rejects_missing_column(
    spark, tmp_path, suffix
):
    expected = make_arrow_table("identifications", [{"feedback": 'a "b",\nc'}, {}])
    source_table = expected.select(expected.column_names[::-1]).rename_columns(
        {"prediction": "score.1"}
    )
    source_table = source_table.add_column(2, "further", pa.array(["x", "y"]))
    path = tmp_path / f"first.{suffix}"
    if suffix == "csv":
        path.write_text(to_delimited_text(source_table.to_pylist()))
    else:
        pq.write_table(source_table, path)
    with pytest.raises(ValueError, match="lacks the columns prediction"):
        read_arrivals(spark, inputs.IDENTIFICATIONS, str(path))
    with settings(spark, {inputs.RENAME_SETTING: "score.1=prediction"}):
        assert_same_rows(
            drain_stream(
                read_arrivals(spark, inputs.IDENTIFICATIONS, str(path)), tmp_path
            ),
            expected,
        )


def test_csv_header_mismatch_fails_stream_and_reports_filename(spark, tmp_path):
    input_dir = write_inbox_csv(tmp_path, {"prediction": "0.9"})
    stream_df = read_arrivals(spark, inputs.IDENTIFICATIONS, input_dir)
    table = make_arrow_table("identifications", [{}])
    Path(input_dir, "second.csv").write_text(
        to_delimited_text(table.select(table.column_names[::-1]).to_pylist())
    )
    with pytest.raises(StreamingQueryException, match="second.csv"):
        drain_stream(stream_df, tmp_path)


@pytest.mark.parametrize(
    "parts", [(4, 2), (2, 4)], ids=["recordings ahead", "identifications ahead"]
)
def test_stream_join_matches_reference_sql_with_one_file_per_batch(
    spark, awkward_data, tmp_path, parts
):
    paths = {"output": str(tmp_path / "out")}
    for name, num_parts in zip(("identifications", "recordings"), parts):
        inbox = Inbox(tmp_path, name)
        paths[name] = str(inbox.path)
        for part in split_input(
            awkward_data, name, ["received_at", "line_no"], num_parts
        ):
            inbox.deliver(part)
    matched_df = relays.run_stream_matching(
        spark, **paths, files_per_batch=1, final=True
    )
    assert_same_rows(
        matched_df, run_sql(relays_sql.STREAM_MATCH_RECORDINGS, awkward_data)
    )


def test_small_batch_shuffles_only_referenced_recordings(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    batch_df = spark.createDataFrame(
        dataset.table("identifications").limit(10).toArrow()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        observations_df = build_batch_observations(
            batch_df, **dataset.paths(*STATIC_INPUTS)
        )
    join_input_files = [
        path for path in observations_df.inputFiles() if "species_list" not in path
    ]
    assert 0 < spark.read.parquet(*join_input_files).count() <= 20


def test_batch_prunes_unreferenced_recording_buckets(spark, sample_data, tmp_path):
    dataset = Dataset(spark, sample_data)
    bucketed_path = str(tmp_path / "recordings.parquet")
    bucketed_df = run_recording_bucketing(
        spark, **dataset.paths("recordings"), output=bucketed_path, buckets=32
    )
    assert_same_rows(bucketed_df, dataset.table("recordings"))
    known_ids = [row.rec_id for row in bucketed_df.take(2)]
    for rec_ids in ([*known_ids, "unknown", None], []):
        batch_df = make_dataframe(
            spark, "identifications", [{"rec_id": rec_id} for rec_id in rec_ids]
        )
        assert len(
            spark.read.parquet(pruned_file_glob(batch_df, bucketed_path)).inputFiles()
        ) <= max(len(rec_ids), 1)
        observations_df = build_batch_observations(
            batch_df, bucketed_path, **dataset.paths("species_list")
        )
        assert_same_rows(
            observations_df,
            build_batch_observations(batch_df, **dataset.paths(*STATIC_INPUTS)),
        )


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    inbox = Inbox(tmp_path, "recordings")
    paths = {"recordings": str(inbox.path), "output": str(tmp_path / "out")}
    existing_query_ids = {query.id for query in spark.streams.active}
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            live_tables.run_stream_outings, spark, **paths, interval="100 milliseconds"
        )
        while not (
            new_queries := [
                query
                for query in spark.streams.active
                if query.id not in existing_query_ids
            ]
        ):
            assert not wait([job_future], timeout=0.1).done
        try:
            for time in ("05:00:00", "05:10:00"):
                inbox.deliver(make_arrow_table("recordings", [{"time": time}]))
                new_queries[0].processAllAvailable()
        finally:
            new_queries[0].stop()
    assert sorted_rows(job_future.result(), "user_anon", "recordings") == [("u1", 2)]


def test_late_recording_merges_outings_across_time_partitions(spark, tmp_path):
    inbox = Inbox(tmp_path, "recordings")

    def ingest_and_get_outings(*start_times: str) -> list[tuple]:
        inbox.deliver(
            make_arrow_table(
                "recordings",
                [dict(zip(("date", "time"), start.split())) for start in start_times],
            )
        )
        outings_df = live_tables.run_stream_outings(
            spark, recordings=str(inbox.path), output=str(tmp_path / "out")
        )
        return [
            (str(first_at), str(last_at), count)
            for first_at, last_at, count in sorted_rows(
                outings_df, "first_at", "last_at", "recordings"
            )
        ]

    earlier = "1970-01-30 23:35:00"
    later = "1970-01-31 00:35:00"
    assert ingest_and_get_outings(earlier, later) == [
        (earlier, earlier, 1),
        (later, later, 1),
    ]
    assert ingest_and_get_outings("1970-01-31 00:05:00") == [(earlier, later, 3)]


def test_batch_prunes_outing_partitions_outside_its_time_range(spark, tmp_path):
    inbox = Inbox(tmp_path, "recordings")
    paths = {"recordings": str(inbox.path), "output": str(tmp_path / "out")}
    inbox.deliver(make_arrow_table("recordings", [{"date": "2020-01-01"}]))
    live_tables.run_stream_outings(spark, **paths)
    for path in tmp_path.glob("out/data/**/*.parquet"):
        path.write_text("deliberately corrupted, so that opening it would fail")
    inbox.deliver(make_arrow_table("recordings", [{"date": "2024-01-01"}]))
    assert len(live_tables.run_stream_outings(spark, **paths).inputFiles()) == 2
