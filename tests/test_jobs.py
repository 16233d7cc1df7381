"""Tests for batch job outputs, idempotent reruns and recovery after interruption."""

import csv
import json
import logging
import re
import shutil
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest

from fieldobs.operators.atlas import ExclusionRule
from fieldobs.operators.observations import CLEANING_COLUMNS, build_observations
from fieldobs.plans import (
    atlas,
    density,
    exports,
    full_run,
    maps,
    packages,
    quality,
    releases,
    statistics,
    taxonomy,
    updates,
)
from fieldobs.plans.dataset import ATLAS_INPUTS, OBSERVATION_INPUTS, Dataset
from fieldobs.plans.incremental import ObservationStore, run_backfill, run_batch_load
from fieldobs.plans.maps_sql import SPECIES_MAP_EXPORT
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.per_species import write_per_species
from fieldobs.sources.versioned import VersionedTable
from tests.building import NOON, file_mtimes, make_dataframe, write_tables
from tests.comparing import assert_same_rows, sorted_rows, run_sql


@pytest.fixture(scope="module")
def awkward(spark, awkward_data):
    return Dataset(spark, awkward_data)


@pytest.fixture(scope="module")
def observations(awkward):
    return awkward.store_observations(["*"])


@pytest.fixture(scope="module")
def gridded(awkward):
    return awkward.store_gridded(["*"])


def read_csv_lines(directory: Path, separator: str = ",") -> list[list[str]]:
    """Return the parsed rows of the single CSV file in a directory."""
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file, delimiter=separator))


@pytest.fixture
def small_atlas(spark, tmp_path):
    """Write atlas inputs for three squares and return the job's path arguments.

    Each square has five observed and predicted species. The first listed square has no square document.
    """
    classes = {
        "possible": "MY.atlasClassEnumA",
        "confirmed": "MY.atlasClassEnumD",
        "other": "X",
        "classless": None,
    }
    species = [*classes, "absent"]
    entries = [
        {"speciesId": name, "atlasClass": value} for name, value in classes.items()
    ]
    square = {
        "name": "own",
        "activityCategory": {"value": "a"},
        "birdAssociationArea": {"value": "b"},
        "data": entries,
    }
    predictions = {
        f"{name}-fi": {"predictions": [{"value": 2.675}]} for name in species
    }
    data_dir = write_tables(
        tmp_path,
        gridded_observations=[
            {"n": n, "identifier": name} for n in (1, 2, 3) for name in species
        ],
        atlas_squares=[
            {"ykj_n": n, "ykj_e": 338, "square_name": "listed"} for n in (2, 3, 1)
        ],
        square_documents=[(f"{n}_338.json", json.dumps(square)) for n in (1, 3)],
        prediction_documents=[
            (f"{n}_338.json", json.dumps(predictions)) for n in (1, 2, 3)
        ],
        finnish_name_lines=[
            {"line": f"Avis\t{name}\t{name}-fi"} for name in ("header", *species)
        ],
    )
    return {
        **Dataset(spark, data_dir).paths("gridded_observations", *ATLAS_INPUTS),
        "output": str(tmp_path / "out"),
    }


@pytest.mark.parametrize(
    ("exclude", "kept"),
    [
        (ExclusionRule.UNCLASSIFIED, ["absent", "confirmed", "possible"]),
        (ExclusionRule.RECORDED, ["absent", "classless", "other"]),
    ],
)
def test_atlas_comparison_applies_exclusion_rule(spark, small_atlas, exclude, kept):
    result_df = atlas.run_atlas_comparison(
        spark, **small_atlas, exclude=exclude, square_limit=1
    )
    assert sorted_rows(
        result_df, "n", "identifier", "atlas_prediction", "square_name"
    ) == [(3, name, 2.67, "own") for name in kept]


def test_atlas_csv_preserves_square_order_and_has_header_when_empty(
    spark, small_atlas, tmp_path, caplog
):
    atlas.run_atlas_comparison(spark, **small_atlas)
    header, *lines = read_csv_lines(tmp_path / "out", ";")
    assert len(header) == 18
    assert [n for n, _ in groupby(line[header.index("n")] for line in lines)] == [
        "3",
        "1",
    ]
    assert (
        f"Skipped squares: 1, listed in {tmp_path}/out_skipped_squares.parquet"
        in caplog.text
    )
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out_skipped_squares.parquet")
    ) == [("2_338.json", "missing")]
    atlas.run_atlas_comparison(spark, **small_atlas, min_value=2.7)
    assert read_csv_lines(tmp_path / "out", ";") == [header]


@pytest.mark.parametrize("name", ["square_documents", "prediction_documents"])
def test_reports_all_malformed_documents(spark, tmp_path, caplog, name):
    files = [(f"{n}_338.json", "{") for n in range(1, 601)]
    assert getattr(atlas, f"read_{name}")(
        spark, write_tables(tmp_path, **{name: files})
    ).isEmpty()
    report_df = spark.read.parquet(
        caplog.text.partition(": 600, listed in ")[2].strip()
    )
    assert sorted_rows(report_df) == sorted(
        (file_name, "malformed") for file_name, _ in files
    )


def test_review_packages_overwrite_output_with_partitioned_csv(
    spark, small_atlas, tmp_path
):
    (tmp_path / "out/package=gone").mkdir(parents=True)
    counts_df = packages.run_review_packages(spark, **small_atlas)
    assert ("b", "atlas_unrecorded_candidates", 6, 2) in sorted_rows(counts_df)
    assert {path.name[:10] for path in tmp_path.glob("out/package=*")} == {
        "package=b-",
        "package=un",
    }
    header, *lines = read_csv_lines(
        tmp_path / "out/package=unknown/report=square_species_evidence", ";"
    )
    assert header[:2] == ["n", "e"] and [line[0] for line in lines] == ["2"] * 5


def test_job_raises_on_missing_column_before_writing(spark, tmp_path):
    make_dataframe(spark, "observations", [{}]).drop("prediction").write.parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(ValueError, match="lacks the columns prediction"):
        statistics.run_species_counts(
            spark, observations=str(tmp_path / "in"), output=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_species_counts_are_written_in_descending_order(
    spark, observations, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "fieldobs"):
        statistics.run_species_counts(
            spark, observations=observations, output=str(tmp_path / "new/counts")
        )
    header, *lines = read_csv_lines(tmp_path / "new/counts")
    assert header == ["accepted_species", "count"]
    assert lines == sorted(lines, key=lambda line: (-int(line[1]), line[0]))
    assert f"{sum(int(count) for _, count in lines)} clean observations" in caplog.text


@pytest.mark.parametrize(
    ("run", "query"),
    [
        (statistics.run_confidence_histogram, statistics.confidence_histogram),
        (statistics.run_reach_sketches, statistics.approx_distinct_users),
    ],
)
def test_job_on_stored_observations_matches_query(
    spark, awkward_data, observations, tmp_path, run, query
):
    assert_same_rows(
        run(spark, observations=observations, output=str(tmp_path)),
        query(spark, awkward_data),
    )


def test_hex_density_supports_custom_region_and_size(
    spark, awkward, observations, tmp_path, caplog
):
    paths = {
        "observations": observations,
        **awkward.paths("boundaries"),
        "output": str(tmp_path),
    }
    cells_df = density.run_hex_density(
        spark, **paths, region="Overlapia", hexagon_size=4, shapes=True
    )
    town_cell, corner_cell = sorted_rows(cells_df, "hex_row", "hex_col", "area_share")
    assert town_cell == pytest.approx((0, 0, 1 / 4)) and corner_cell == pytest.approx(
        (0, 2, 1 / 4 - 1 / 60)
    )
    assert density.run_hex_density(spark, **paths, region="Atlantis").isEmpty()
    assert "no region named Atlantis" in caplog.text


def test_monthly_profiles_write_one_file_per_slug_in_month_order(
    spark, observations, tmp_path
):
    (tmp_path / "species=Gone").mkdir()
    profiles_df = statistics.run_monthly_profiles(
        spark, observations=observations, output=str(tmp_path)
    )
    assert not (tmp_path / "species=Gone").exists()
    written_rows = [
        tuple(line)
        for directory in tmp_path.glob("species=*")
        for line in read_csv_lines(directory)[1:]
    ]
    assert sorted(written_rows) == sorted(
        tuple(map(str, row)) for row in sorted_rows(profiles_df)
    )
    shared_slug_rows = [
        (name, int(month))
        for name, _, month, _ in read_csv_lines(tmp_path / "species=P_ll__sp_")[1:]
    ]
    assert shared_slug_rows == [
        (name, month) for month in range(1, 13) for name in ("Pällä sp.", "Pöllö sp.")
    ]


def test_map_export_resumes_after_partial_run(
    spark, observations, awkward_data, tmp_path
):
    paths = {"observations": observations, "output": str(tmp_path)}
    maps.run_map_export(spark, **paths, stop_before="O")
    species_mtimes = file_mtimes(tmp_path / "points/species=Avis_una")
    shutil.rmtree(tmp_path / "points/species=Novum_nomen")
    # Simulate a partial write with a file truncated mid-line.
    filesystem.write_text(
        spark, f"{tmp_path}/points/species=P_ll__sp_/part-0.csv", "accepted_species,sl"
    )

    resumed_df = maps.run_map_export(spark, **paths, resume=True)
    assert {
        slug
        for slug, action in sorted_rows(resumed_df, "slug", "action")
        if action == "skipped"
    } == {"", "123", "Avis_una"}
    assert (
        species_mtimes
        and file_mtimes(tmp_path / "points/species=Avis_una") == species_mtimes
    )
    assert_same_rows(
        maps.MapExport(spark, str(tmp_path)).points(),
        run_sql(SPECIES_MAP_EXPORT, awkward_data),
    )

    mtimes_before_rerun = file_mtimes(tmp_path)
    assert set(
        sorted_rows(maps.run_map_export(spark, **paths, resume=True), "action")
    ) == {("skipped",)}
    assert file_mtimes(tmp_path) == mtimes_before_rerun


def test_interrupted_map_export_skips_completed_species_on_resume_and_overwrites_otherwise(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, observations=[{"accepted_species": name} for name in "AAABCD"]
    )
    paths = {
        **Dataset(spark, data_dir).paths("observations"),
        "output": str(tmp_path / "out"),
    }

    def write_or_raise(df, *args, **kwargs):
        if not df.filter("slug = 'D'").isEmpty():
            raise InterruptedError("stopped by the test")
        write_per_species(df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maps, "write_per_species", write_or_raise)
        maps.run_map_export(spark, **paths)
    (truncated_file,) = tmp_path.glob("out/points/species=C/*.csv")
    truncated_file.write_text(truncated_file.read_text()[:-3])
    resumed_df = maps.run_map_export(spark, **paths, resume=True)
    assert [action for _, action in sorted_rows(resumed_df, "slug", "action")] == [
        "skipped",
        "skipped",
        "written",
        "written",
    ]
    assert sorted_rows(maps.MapExport(spark, paths["output"]).points(), "slug") == [
        (name,) for name in "AAABCD"
    ]

    maps.run_map_export(spark, **paths, stop_before="B")
    assert [path.name for path in tmp_path.glob("out/points/species=*")] == [
        "species=A"
    ]
    assert sorted_rows(maps.MapExport(spark, paths["output"]).finished()) == [
        ("A", "A", 3, 3)
    ]


def test_map_export_records_total_for_species_without_points(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        observations=[
            {"user_anon": None},
            {"accepted_species": "Winter bird", "month": 1},
        ],
    )
    paths = {
        **Dataset(spark, data_dir).paths("observations"),
        "output": str(tmp_path / "out"),
    }
    maps.run_map_export(spark, **paths)
    assert sorted_rows(maps.run_map_export(spark, **paths, resume=True)) == [
        ("Avis una", "Avis_una", 1, 0, "skipped")
    ]
    assert not list(tmp_path.glob("out/points/species=*"))


def test_density_report_formats_numbers(spark, awkward, tmp_path):
    rows = [
        ("u1", f"Avis {i % 6}", 60.437, 25.563, 0.95 + i % 2 / 100) for i in range(1201)
    ]
    data_dir = write_tables(
        tmp_path, observations=[dict(zip(CLEANING_COLUMNS, row)) for row in rows]
    )
    paths = {
        **Dataset(spark, data_dir).paths("observations"),
        **awkward.paths("boundaries"),
    }
    density.run_density_report(spark, **paths, output=str(tmp_path / "report.txt"))
    lines = (tmp_path / "report.txt").read_text().splitlines()
    assert {
        "Observations: 1,201",
        "Latitude: 60.437 to 60.437",
        "Confidence, mean: 0.955",
    } <= set(lines)
    assert {
        "Observations per hexagon, mean: 1201.0",
        "1. Avis 0: 201",
        "5. Avis 4: 200",
        "1. u1: 1,201",
    } <= set(lines)
    assert not any("Avis 5" in line for line in lines)


def test_validation_routes_each_row_to_either_clean_or_quarantine(
    spark, awkward, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "fieldobs"):
        violations_df = quality.run_recording_validation(
            spark, **awkward.paths("recordings"), output=str(tmp_path)
        )
    clean_df, quarantine_df = (
        inputs.RECORDINGS.read(spark, f"{tmp_path}/rows={name}")
        for name in ("clean", "quarantine")
    )
    assert_same_rows(clean_df.union(quarantine_df), awkward.table("recordings"))
    assert set(sorted_rows(quarantine_df, "line_no")) == set(
        sorted_rows(violations_df, "line_no")
    )
    assert (
        f"""'bad_date': {violations_df.filter("rule = 'bad_date'").count()}"""
        in caplog.text
    )


def test_invalid_upload_lines_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    updates.run_upload_parsing(
        spark, **awkward.paths("upload_lines"), output=str(tmp_path)
    )
    valid_rows = sorted_rows(
        spark.read.parquet(f"{tmp_path}/sound.parquet"),
        "rec_id",
        "lat",
        "lon",
        "point_count_loc",
    )
    assert {
        ("r1", -0.5, 25.25, ' second, "quoted" \\'),
        ("r2", None, 24.5, None),
        ("new1", None, None, None),
    } < set(valid_rows)
    errors_by_line = dict(
        sorted_rows(
            spark.read.parquet(f"{tmp_path}/quarantine.parquet"), "line", "problem"
        )
    )
    expected = {
        "": "blank",
        'new3,mid"dle,60,25,a': "quoting",
        "new2,u1,60,25": "field_count",
        ',u1,"60,5",25,a': "no_rec_id",
        "new4,u1,6e1,25,a": "bad_number",
    }
    assert expected.items() < errors_by_line.items()


def test_recording_merge_is_atomic_and_idempotent(
    spark, awkward, tmp_path, stop_at_commit
):
    paths = {**awkward.paths("recordings", "upload_lines"), "store": str(tmp_path)}
    with stop_at_commit(3):
        updates.run_recording_merge(spark, **paths)
    previous_df = VersionedTable(
        spark, str(tmp_path), updates.STORED_RECORDINGS, ["bucket"]
    ).read()
    assert set(sorted_rows(previous_df, "action")) == {("kept",)}
    merged_df = updates.run_recording_merge(spark, **paths)
    assert {
        ("r1", "u9", "updated"),
        ("r2", None, "updated"),
        ("new1", None, "inserted"),
    } < set(sorted_rows(merged_df, "rec_id", "user_anon", "action"))
    assert_same_rows(
        updates.run_recording_merge(spark, **paths).drop("action"),
        merged_df.drop("action"),
    )


def test_single_recording_update_rewrites_only_its_bucket(spark, tmp_path):
    store_path = str(tmp_path / "store")
    recordings = [{"rec_id": f"r{i}"} for i in range(99)]
    for updated_id in ("r1", "r2"):
        lines = [
            {"file_name": "a.csv", "line": line}
            for line in ("rec_id,user_anon", f"{updated_id},new")
        ]
        dataset = Dataset(
            spark,
            write_tables(
                tmp_path / updated_id, recordings=recordings, upload_lines=lines
            ),
        )
        merged_df = updates.run_recording_merge(
            spark, **dataset.paths("recordings", "upload_lines"), store=store_path
        )
    assert sorted_rows(merged_df.filter("user_anon = 'new'"), "rec_id", "action") == [
        ("r1", "kept"),
        ("r2", "updated"),
    ]
    assert (
        merged_df.count() == 99
        and len(list(tmp_path.glob("store/data/version=3/bucket=*"))) == 1
    )


def test_small_batch_reads_only_matching_bucket_of_previous_batches(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))
    species_df = make_dataframe(spark, "species_list", [{}])
    rows = [{"rec_id": f"r{i}"} for i in range(99)]
    store.load(
        1,
        make_dataframe(spark, "recordings", rows),
        make_dataframe(spark, "identifications", rows),
        species_df,
    )
    small_batch_df = make_dataframe(spark, "recordings", [{}])
    target_bucket = f"bucket={small_batch_df.select(store.bucket).first()[0]}"
    for path in tmp_path.glob("*/batch=1/bucket=*/*.parquet"):
        if path.parent.name != target_bucket:
            path.write_text("deliberately corrupted, so that opening it would fail")
    store.load(
        2, small_batch_df, make_dataframe(spark, "identifications", [{}]), species_df
    )
    assert store.observations().filter("rec_id = 'r1'").count() == 4


def test_release_is_atomic_and_records_changes_since_previous_release(
    spark, tmp_path, stop_at_commit
):
    def publish(release: int, results: dict[str, dict]) -> None:
        identifications = [
            {"result_id": result_id, **overrides}
            for result_id, overrides in results.items()
        ]
        tables = {
            "recordings": [{}],
            "identifications": identifications,
            "species_list": [{}],
            "taxonomy": [],
        }
        paths = Dataset(spark, write_tables(tmp_path / str(release), **tables)).paths(
            *tables
        )
        releases.run_release(
            spark, **paths, store=str(tmp_path / "store"), release=release
        )

    publish(1, {"same": {}, "rescored": {}, "refuted": {}})
    updated_results = {
        "same": {},
        "rescored": {"prediction": 0.91},
        "refuted": {"feedback": " Wrong"},
        "new": {},
    }
    with stop_at_commit(1):
        publish(2, updated_results)
    assert releases.ReleaseStore(spark, str(tmp_path / "store")).rows(2).isEmpty()
    publish(2, updated_results)
    store = releases.ReleaseStore(spark, str(tmp_path / "store"))
    assert sorted_rows(store.rows(1), "result_id") == [
        ("refuted",),
        ("rescored",),
        ("same",),
    ]
    assert sorted_rows(store.rows(2), "result_id") == [
        ("new",),
        ("rescored",),
        ("same",),
    ]
    assert [
        action for _, action in sorted_rows(store.changes(2), "result_id", "action")
    ] == ["insert", "delete", "update"]


def test_species_list_merge_is_idempotent_and_readable_as_input(
    spark, awkward, tmp_path
):
    paths = {
        **awkward.paths("species_list", "app_species", "taxonomy"),
        "store": str(tmp_path),
    }
    first_run_df = taxonomy.run_species_list_merge(spark, **paths)
    assert ("Pöllö sp.", 2, "late", "Pöllö sp.", None, "updated") in sorted_rows(
        first_run_df
    )
    assert set(
        sorted_rows(taxonomy.run_species_list_merge(spark, **paths), "action")
    ) == {("kept",)}
    assert_same_rows(
        inputs.SPECIES_LIST.read(spark, f"{tmp_path}/data/version=2"),
        first_run_df.drop("action"),
    )


def test_incremental_load_matches_full_ingest_after_each_batch(
    spark, awkward, tmp_path, stop_at_commit
):
    *tables, species_df = awkward.tables(*OBSERVATION_INPUTS)

    def load_batch(batch: int) -> None:
        batch_dfs = (table.filter(f"line_no % 3 = {batch}") for table in tables)
        ObservationStore(spark, str(tmp_path)).load(batch, *batch_dfs, species_df)

    with stop_at_commit(2):
        load_batch(2)
    for batch in range(3):
        load_batch(batch)
        expected_df = build_observations(
            *(table.filter(f"line_no % 3 <= {batch}") for table in tables), species_df
        )
        assert_same_rows(
            ObservationStore(spark, str(tmp_path)).observations(), expected_df
        )
    mtimes_before_rerun = file_mtimes(tmp_path)
    load_batch(1)
    assert file_mtimes(tmp_path) == mtimes_before_rerun


def test_late_arriving_recording_joins_its_identification_without_rewriting_other_months(
    spark, tmp_path
):
    late_row = {"rec_id": "late", "date": "2023-05-01"}
    data_dir = write_tables(
        tmp_path,
        recordings=[{}, {**late_row, "received_at": NOON + timedelta(hours=12)}],
        identifications=[{}, late_row],
        species_list=[{}],
    )
    paths = Dataset(spark, data_dir).paths(*OBSERVATION_INPUTS)
    summary_df = run_backfill(
        spark, **paths, store=str(tmp_path / "store"), batch_starts=["2024-06-02"]
    )
    assert sorted_rows(summary_df) == [(2023, 5, 1, 0, 2), (2024, 6, 1, 0, 1)]
    assert [
        path.name for path in tmp_path.glob("store/observations/data/version=2/year=*")
    ] == ["year=2023"]


def test_duplicate_recording_in_later_batch_fans_out_identifications(spark, tmp_path):
    for batch, identifications in ((1, [{}, {}]), (2, [])):
        data_dir = write_tables(
            tmp_path / str(batch),
            recordings=[{}],
            identifications=identifications,
            species_list=[{}],
        )
        paths = Dataset(spark, data_dir).paths(*OBSERVATION_INPUTS)
        summary_df = run_batch_load(
            spark, **paths, store=str(tmp_path / "store"), batch=batch
        )
    assert sorted_rows(summary_df) == [(2024, 6, 4, 0, 2)]


def test_extracts_match_filters_and_prune_band_partitions(spark, gridded, tmp_path):
    gridded_df = inputs.GRIDDED_OBSERVATIONS.read(spark, gridded)
    assert_same_rows(
        exports.run_extract_store(
            spark, gridded_observations=gridded, store=str(tmp_path)
        ),
        gridded_df,
    )
    single_species_df = gridded_df.filter("accepted_species = 'Avis una'")
    assert_same_rows(
        exports.run_extract(spark, store=str(tmp_path), species="Avis una"),
        single_species_df,
    )

    n, e = min(sorted_rows(single_species_df.filter("n < 0"), "n", "e"))
    for other_band_file in set(tmp_path.glob("band=*/*.parquet")) - set(
        tmp_path.glob(f"band={n // 10}/*")
    ):
        other_band_file.write_text(
            "deliberately corrupted, so that opening it would fail"
        )
    extract_df = exports.run_extract(
        spark, store=str(tmp_path), square=(n, e), species="Avis una"
    )
    assert_same_rows(extract_df, single_species_df.filter(f"n = {n} AND e = {e}"))


def test_occurrence_export_writes_nested_json_lines_partitioned_by_year(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        recordings=[{"lat": 65.0}, {"lat": 61.0}, {"rec_id": "silent"}],
        identifications=[
            {"prediction": 0.91},
            {"result_id": "i2", "prediction": 0.92},
            {"species": "Avis altera"},
        ],
        species_list=[{}, {"species": "Avis altera", "identifier": "T.2"}],
    )
    exports.run_occurrence_export(
        spark,
        **Dataset(spark, data_dir).paths(*OBSERVATION_INPUTS),
        output=str(tmp_path / "out"),
    )
    (line,) = (
        line
        for path in tmp_path.glob("out/year=2024/*.json")
        for line in path.read_text().splitlines()
    )
    assert json.loads(line) == {
        "rec_id": "r1",
        "user_anon": "u1",
        "date": "2024-06-01",
        "lat": 61.0,
        "lon": 24.9384,
        "occurrences": [
            {
                "occurrence_no": 1,
                "identifier": "T.2",
                "results": 1,
                "best_prediction": 0.99,
            },
            {
                "occurrence_no": 2,
                "identifier": "T.1",
                "results": 2,
                "best_prediction": 0.92,
            },
        ],
    }


def test_full_run_validates_all_inputs_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", recordings=[{}], identifications=[{}], species_list=[{}]
    )
    with pytest.raises(ValueError, match="atlas_squares was not found"):
        full_run.run_everything(
            spark, data_dir=str(data_dir), output=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
