"""Tests for the command-line interface."""

import pytest

from fieldobs import cli
from tests.comparing import sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--master" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types(spark, awkward_data, tmp_path):
    path_args = [
        f"--{name.replace('_', '-')}={awkward_data / name}.parquet"
        for name in ("recordings", "identifications", "species_list")
    ]
    assert (
        cli.main(
            ["ingest", *path_args, f"--output={tmp_path}/all", "--min-confidence=0.99"]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "gridding",
                f"--observations={tmp_path}/all",
                f"--output={tmp_path}/gridded",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "extract-store",
                f"--gridded-observations={tmp_path}/gridded",
                f"--store={tmp_path}/store",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "extract",
                f"--store={tmp_path}/store",
                "--square",
                "667",
                "338",
                f"--output={tmp_path}/one",
            ]
        )
        == 0
    )
    assert min(
        sorted_rows(spark.read.parquet(f"{tmp_path}/one"), "n", "e", "prediction")
    ) == (667, 338, 0.99)


def test_query_command_shows_and_saves_results(spark, awkward_data, tmp_path, capsys):
    arguments = [
        "query",
        "--name=cleaning_funnel",
        f"--data-dir={awkward_data}",
        f"--output={tmp_path}/funnel.csv",
        "--show=8",
    ]
    assert cli.main(arguments) == 0
    assert "below_ingest" in capsys.readouterr().out
    assert (
        next(tmp_path.glob("funnel.csv/*.csv"))
        .read_text()
        .startswith("step,outcome,row_count,entering\n1,")
    )


def test_schema_mismatch_fails_before_writing_output(
    spark, awkward_data, tmp_path, caplog
):
    assert (
        cli.main(
            [
                "gridding",
                f"--observations={awkward_data}/recordings.parquet",
                f"--output={tmp_path}/out",
            ]
        )
        == 1
    )
    assert "lacks the columns year, month, day" in caplog.text
    assert not (tmp_path / "out").exists()
