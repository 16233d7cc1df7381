"""Tests for reading inputs in their source formats and for writing CSV. All file contents are synthetic."""

import gzip
import logging
import math
import shutil
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from fieldobs.cli import QUERIES
from fieldobs.operators.sampling import head_sample
from fieldobs.plans.dataset import Dataset
from fieldobs.sources import inputs
from fieldobs.sources.csv_records import MAX_RECORD_BYTES_SETTING, read_records
from fieldobs.sources.delimited import read_delimited, write_delimited
from fieldobs.sources.schemas import BIGINT, TEXT, columns
from fieldobs.sources.text_files import read_lines
from tests.awkward_data import generate_edge_case_tables
from tests.building import NOON, make_dataframe, settings
from tests.comparing import assert_same_rows, sorted_rows
from tests.delivering import to_delimited_text, deliver


@pytest.fixture(scope="module")
def delivered_data(awkward_data, tmp_path_factory):
    return deliver(awkward_data, tmp_path_factory.mktemp("delivered"))


@pytest.mark.parametrize("name", generate_edge_case_tables())
def test_source_files_match_parquet_tables(spark, awkward_data, delivered_data, name):
    def read_normalized(data_dir):
        df = Dataset(spark, data_dir).table(name).drop("received_at", "vertex_no")
        if "line_no" not in df.columns:
            return df
        return df.selectExpr(
            "row_number() OVER (ORDER BY line_no) AS place", "* EXCEPT (line_no)"
        )

    assert_same_rows(read_normalized(delivered_data), read_normalized(awkward_data))


@pytest.mark.parametrize(
    "name", ["resolve_species_names", "atlas_candidates", "hex_density"]
)
def test_jobs_return_same_rows_from_source_files_and_parquet(
    spark, awkward_data, delivered_data, name
):
    assert_same_rows(
        QUERIES[name](spark, delivered_data), QUERIES[name](spark, awkward_data)
    )


def test_csv_is_parsed_only_once(spark, delivered_data, tmp_path):
    path = shutil.copy(
        delivered_data / "identifications.csv", tmp_path / "identifications.csv"
    )
    df = inputs.IDENTIFICATIONS.read(spark, str(path))
    path.write_text("deliberately overwritten, so that reading it again would show")
    assert sorted_rows(head_sample(df, 3), "line_no") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(("split_bytes", "line_end"), [(97, "\n"), (1000, "\r\n")])
def test_parsed_rows_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes, line_end
):
    notes = [
        "a",
        "",
        None,
        "a\nb",
        '"\n"',
        "\n\n",
        'x\r\n1,"like a record"\ny',
        "long\n" * 60,
        "\\",
        " ä, ",
        "a\r",
    ]
    rows = [{"id": i, "note": notes[i * 7 % len(notes)]} for i in range(120)]
    lines = [
        to_delimited_text([row]).partition("\n")[2].removesuffix("\n") for row in rows
    ]
    (tmp_path / "notes.csv").write_bytes(
        line_end.join(["id,note", *lines[:50], "", *lines[50:]]).encode()
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, split_conf):
        actual_df = read_delimited(
            spark, str(tmp_path), columns(line_no=BIGINT, id=BIGINT, note=TEXT)
        )
    assert len(actual_df.inputFiles()) > 4
    assert sorted_rows(actual_df) == [(row["id"] + 1, *row.values()) for row in rows]


@pytest.mark.parametrize(
    ("lines", "error"),
    [
        (
            ['"Avis;1;early'],
            "1 records have the problem 'quoting', first record 2 in .*names.csv",
        ),
        (
            ['"Avis;1;early', "Avis;2;late", '"Avis;3;late'],
            "'quoting', first record 2 in .*names.csv",
        ),
        (["Avis;1"], "'field_count', first record 2"),
        (["Avis;1;early;"], "'field_count', first record 2"),
    ],
)
def test_malformed_record_raises_error_with_location(spark, tmp_path, lines, error):
    path = tmp_path / "names.csv"
    path.write_text(
        "\n".join(["species;count;breedingtime", "Avis;0;", *lines, "Avis;9;"])
    )
    with pytest.raises(ValueError, match=error):
        inputs.APP_SPECIES.read(spark, str(path))


def with_split_size(spark, split_bytes):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    return settings(spark, split_conf)


def scan_quotes(text):
    """Scan each character and return the offset of the unclosed quote (or None) and the offsets of quoting errors."""
    state, quote_start, errors = "start", None, []
    for offset, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char == ",":
            state = "start"
        elif char == '"' and state != "plain":
            state, quote_start = "quoted", offset if state == "start" else quote_start
        else:
            errors += [quote_start if state == "closed" else offset] * (
                char == '"' or state == "closed"
            )
            state = "plain"
    return quote_start if state == "quoted" else None, errors


def sequential_records(text):
    records = [""]
    for line in text.split("\n"):
        errors = scan_quotes(f'"{line}')[1]
        if (
            scan_quotes(records[-1])[0] is None
            or 0 in errors
            or (errors and not scan_quotes(line)[1])
        ):
            records.append(line)
        else:
            records[-1] += f"\n{line}"
    for record in records:
        quote_start = (
            len(record) if scan_quotes(record)[0] is None else scan_quotes(record)[0]
        )
        unclosed_field, *remaining_lines = record[quote_start:].split("\n")
        yield from filter(
            None, [record[:quote_start] + unclosed_field, *remaining_lines]
        )


@pytest.mark.parametrize("split_bytes", [61, 2**20])
def test_record_boundaries_match_sequential_parser(spark, tmp_path, split_bytes):
    rng, expected = Random(split_bytes), []
    for name in "abc":
        fuzz_text = "".join(
            rng.choices(['"', '""', ",", "a", "\n", "\n", ',"', '",'], k=700)
        )
        (tmp_path / f"{name}.csv").write_text(fuzz_text)
        expected += sequential_records(fuzz_text)
    with with_split_size(spark, split_bytes):
        records_df = read_records(spark, str(tmp_path), ",", lambda texts: texts)
    assert sorted_rows(records_df, "record_no", "text") == list(enumerate(expected, 1))


@pytest.mark.parametrize("split_bytes", [5 * 2**20, 2**27])
def test_reads_36_megabyte_record_intact(spark, tmp_path, split_bytes):
    (tmp_path / "notes.csv").write_text(
        'id,note\n1,a\n2,"' + ("x" * 99 + "\n") * 360_000 + '"\n3,b\n'
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        actual_df = read_delimited(
            spark, str(tmp_path), columns(line_no=BIGINT, id=BIGINT, note=TEXT)
        )
    assert sorted_rows(actual_df.selectExpr("line_no", "id", "length(note)")) == [
        (1, 1, 1),
        (2, 2, 36_000_000),
        (3, 3, 1),
    ]


@pytest.mark.parametrize(
    ("name", "split_bytes"),
    [("notes.csv", 300), ("notes.csv", 2**20), ("notes.csv.gz", 300)],
)
def test_oversized_record_raises_error_with_file_name_for_any_split_size(
    spark, tmp_path, name, split_bytes
):
    content = ('id,note\n1,a\n2,"' + "x\n" * 498 + '"\n3,b\n').encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    with with_split_size(spark, split_bytes), settings(
        spark, {MAX_RECORD_BYTES_SETTING: 1000}
    ):
        assert sorted_rows(
            read_delimited(spark, str(tmp_path), columns(id=BIGINT))
        ) == [(1,), (2,), (3,)]
        spark.conf.set(MAX_RECORD_BYTES_SETTING, 999)
        with pytest.raises(
            ValueError,
            match=f"{name} has a record of 1000 bytes.*{MAX_RECORD_BYTES_SETTING}",
        ):
            read_delimited(spark, str(tmp_path), columns(id=BIGINT))


def test_read_applies_column_renames(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "species;count;breedingtime;Taxon;identifier\nAvis;1;;Avis una;T.1\n"
    )
    with settings(
        spark, {inputs.RENAME_SETTING: "Taxon=accepted_species,unused=other"}
    ):
        species_df = inputs.SPECIES_LIST.read(spark, str(tmp_path / "list.csv"))
    assert sorted_rows(species_df) == [("Avis", 1, None, "Avis una", "T.1")]

    expected_df = make_dataframe(spark, "observations", [{}])
    path = str(tmp_path / "foreign.parquet")
    expected_df.withColumnRenamed("identifier", "id").withColumn(
        "month", expected_df.month.cast("double")
    ).write.parquet(path)
    actual_df = inputs.OBSERVATIONS.read(spark, path, renames=["id=identifier"])
    assert actual_df.dtypes == expected_df.dtypes and sorted_rows(
        actual_df
    ) == sorted_rows(expected_df)
    with pytest.raises(ValueError, match="lacks the columns identifier"):
        inputs.OBSERVATIONS.read(spark, path)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for name, numbers in {
        "b.txt": range(301, 1001),
        "a.txt": range(1, 301),
        "c.txt": range(1001, 1004),
    }.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = sorted_rows(read_lines(spark, str(tmp_path)), "line_no", "line")
    assert lines == [(number, str(number)) for number in range(1, 1004)]


def test_read_normalizes_headers_and_ignores_extra_columns(spark, tmp_path):
    path = tmp_path / "checklist.tsv"
    path.write_text(
        "Identifier\tRank\tScientific name\tSynonyms\nT.1\tspecies\tAvis una\tAvis prima\n"
    )
    assert sorted_rows(inputs.TAXONOMY.read(spark, str(path))) == [
        (1, "Avis una", "Avis prima", "T.1")
    ]


def test_uncastable_value_becomes_null_and_is_logged(spark, tmp_path, caplog):
    path = tmp_path / "names.csv"
    path.write_text("species;count;breedingtime\nAvis una;many;early\n")
    assert sorted_rows(inputs.APP_SPECIES.read(spark, str(path))) == [
        ("Avis una", None, "early")
    ]
    assert "1 records have the problem 'bad_value'" in caplog.text


def test_reads_csv_exported_from_spreadsheets_and_dataframes(spark, tmp_path):
    path = tmp_path / "identifications.csv"
    header = "result_id,,rec_id,species,prediction,orig_prediction,song_start,isseen,isheard,feedback,model_version"
    path.write_text(
        f"{header}\ni1,0,r1,Avis una,nan,-inf,3,True,f,,m1\n\n",
        encoding="utf-8-sig",
        newline="\r\n",
    )
    expected = {
        "prediction": math.nan,
        "orig_prediction": -math.inf,
        "isseen": True,
        "isheard": False,
    }
    actual_df = inputs.IDENTIFICATIONS.read(spark, str(path))
    assert_same_rows(
        actual_df.drop("received_at"),
        make_dataframe(spark, "identifications", [expected]).drop("received_at"),
    )


def test_missing_column_in_later_file_raises_error(spark, tmp_path):
    (tmp_path / "0.csv").touch()
    (tmp_path / "a.csv").write_text("species;count;breedingtime\nAvis una;1;early\n")
    (tmp_path / "b.csv").write_text("Breedingtime;total;species\nlate;2;Avis altera\n")
    with pytest.raises(ValueError, match="other_header.*b.csv"):
        inputs.APP_SPECIES.read(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", [19, 2**20])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, split_bytes):
    files = {
        "a.csv": "species;count;breedingtime\nuna;1;early\n",
        "b.csv": 'Breedingtime;"a;b";Count;Taxon\r\nlate;x;2;"al\ntera"\r\n;;3;""\r\n',
        "c.csv": "headless;4;late\n",
        "d.csv": "count;species;breedingtime\n",
        "e.csv": '"count";"breedingtime";"species"\n5;;"quin""ta"',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    schema = columns(inputs.APP_SPECIES.schema, line_no=BIGINT)
    with with_split_size(spark, split_bytes):
        actual_df = read_delimited(
            spark, str(tmp_path), schema, ";", {"Taxon": "species"}
        )
    assert sorted_rows(actual_df, "line_no", "species", "count", "breedingtime") == [
        (1, "una", 1, "early"),
        (2, "al\ntera", 2, "late"),
        (3, "", 3, None),
        (4, "headless", 4, "late"),
        (5, 'quin"ta', 5, None),
    ]


def test_reads_table_split_across_files_with_random_column_layouts(
    spark, awkward_data, tmp_path
):
    rng = Random(0)
    rows = pq.read_table(awkward_data / "identifications.parquet").to_pylist()
    for part in range(20):
        column_names = [*rows[0], *(f"extra_{i}" for i in range(rng.randrange(30)))]
        rng.shuffle(column_names)
        content = to_delimited_text(
            [
                {name: row.get(name, "x,y") for name in column_names}
                for row in rows[part::20]
            ]
        )
        (tmp_path / f"{part}.csv").write_bytes(content.encode())
    actual_df = inputs.IDENTIFICATIONS.read(spark, str(tmp_path))
    assert_same_rows(actual_df, Dataset(spark, awkward_data).table("identifications"))


def test_check_inputs_reports_all_errors(spark, tmp_path, awkward_data):
    (tmp_path / "names.csv").write_text("species;count\n")
    paths = {
        "app_species": str(tmp_path / "names.csv"),
        "finnish_name_lines": str(tmp_path / "absent.tsv"),
        "species_list": str(awkward_data / "app_species.parquet"),
        "recordings": str(awkward_data / "recordings.parquet"),
    }
    with pytest.raises(
        ValueError,
        match="breedingtime.*finnish_name_lines was not found.*accepted_species, identifier$",
    ):
        inputs.check_inputs(spark, paths)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    notes = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "null",
        "\N{BIRD}",
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324]
    timestamp = NOON + timedelta(microseconds=123_456)
    df = make_dataframe(
        spark,
        "identifications",
        [
            {"feedback": note, "prediction": number, "received_at": timestamp}
            for note in notes
            for number in numbers
        ],
    )
    assert_same_rows(write_delimited(df, str(tmp_path / "out"), ["line_no"]), df)
    assert_same_rows(inputs.IDENTIFICATIONS.read(spark, str(tmp_path / "out")), df)


@pytest.mark.parametrize("count", [0, 10, 250_000])
def test_csv_round_trips_with_consistent_layout_for_any_row_count(
    spark, tmp_path, count
):
    df = (
        spark.range(count)
        .selectExpr("id", "'a' AS name", "-id AS place")
        .repartition(5)
    )
    write_delimited(spark.range(99), str(tmp_path), ["id"])
    written_df = write_delimited(
        df, str(tmp_path), ["place"], separator=";", omit=["place"]
    )
    files = sorted(tmp_path.glob("*.csv"))
    assert (len(files) > 1) == (count > 10)
    lines = "".join(path.read_text() for path in files).splitlines()
    assert lines == ["id;name", *(f"{i};a" for i in reversed(range(count)))]
    for actual_df in (
        written_df,
        read_delimited(spark, str(tmp_path), written_df.schema, ";"),
    ):
        assert sorted(
            actual_df.filter("name = 'a'").toArrow()["id"].to_pylist()
        ) == list(range(count))
