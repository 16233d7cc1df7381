"""Tests for streaming CSV conversion. All input files are synthetic, and some are deliberately malformed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fieldobs.sources import inputs
from fieldobs.streaming import conversion
from fieldobs.streaming.arrivals import for_each_batch, read_arrivals
from fieldobs.streaming.conversion import LINES_PER_BATCH, run_stream_conversion
from tests.building import settings
from tests.comparing import sorted_rows

OTHER_COLUMNS = (
    "rec_id,species,orig_prediction,song_start,isseen,isheard,feedback,model_version"
)
EMPTY_FIELDS = "," * 7


def convert(spark, base_dir: Path, files: dict[str, str]):
    (base_dir / "inbox").mkdir(exist_ok=True)
    for name, content in files.items():
        (base_dir / "inbox" / name).write_text(content)
    return run_stream_conversion(
        spark,
        name="identifications",
        source=f"{base_dir}/inbox",
        output=f"{base_dir}/out",
    )


def test_every_record_is_stored_or_quarantined_regardless_of_file_layout(
    spark, tmp_path
):
    files = {
        "0 lacking.csv": f"result_id,{OTHER_COLUMNS}\ni0,{EMPTY_FIELDS}\n",
        "a [1].csv": f'result_id,prediction,{OTHER_COLUMNS}\n"i\n1",0.1,{EMPTY_FIELDS}\n5" mic,0.2,{EMPTY_FIELDS}\ni3,n/a,{EMPTY_FIELDS}\n',
        "b%2.csv": f"{OTHER_COLUMNS},score,line_no,result_id\n{EMPTY_FIELDS},0.4,77,i4\n{EMPTY_FIELDS},0.5\n",
        "empty.csv": "",
        "headless.csv": f"i6,0.6,{EMPTY_FIELDS}\n",
    }
    with settings(
        spark,
        {
            inputs.RENAME_SETTING: "score=prediction",
            "spark.sql.files.maxPartitionBytes": 64,
        },
    ):
        stored_df = convert(spark, tmp_path, files)
    assert sorted_rows(stored_df, "line_no", "result_id", "prediction") == [
        (2, "i\n1", 0.1),
        (77, "i4", 0.4),
    ]
    assert stored_df.filter("received_at IS NULL").isEmpty()
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "record_no", "problem", "text"
    ) == [
        (1, "other_header", f"i0,{EMPTY_FIELDS}"),
        (3, "quoting", f'5" mic,0.2,{EMPTY_FIELDS}'),
        (4, "bad_value", f"i3,n/a,{EMPTY_FIELDS}"),
        (6, "field_count", f"{EMPTY_FIELDS},0.5"),
        (7, "other_header", f"i6,0.6,{EMPTY_FIELDS}"),
    ]


def test_downstream_reader_receives_rows_exactly_once_after_batch_replay(
    spark, tmp_path
):
    assert convert(spark, tmp_path, {}).isEmpty()
    stream_df = read_arrivals(
        spark, inputs.IDENTIFICATIONS, f"{tmp_path}/out/rows.parquet"
    )
    received = []

    def consume_stream():
        for_each_batch(
            stream_df,
            lambda df, _: received.extend(sorted_rows(df, "line_no", "result_id")),
            tmp_path,
            None,
        )

    def inject_failure(*_):
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(conversion.log, "info", inject_failure)
        convert(
            spark,
            tmp_path,
            {"a.csv": f"result_id,prediction,{OTHER_COLUMNS}\ni1,0.1,{EMPTY_FIELDS}\n"},
        )
    consume_stream()
    assert received == [(1, "i1")]
    convert(
        spark,
        tmp_path,
        {"b.csv": f"prediction,result_id,{OTHER_COLUMNS}\n0.2,i2,{EMPTY_FIELDS}\n"},
    )
    consume_stream()
    assert received == [(1, "i1"), (LINES_PER_BATCH + 1, "i2")]


@pytest.mark.parametrize(
    ("name", "error"),
    [("boundaries", "isn't delivered as CSV"), ("birds", "no input birds")],
)
def test_rejects_non_csv_and_unknown_inputs(spark, tmp_path, name, error):
    with pytest.raises(ValueError, match=error):
        run_stream_conversion(
            spark, name=name, source=f"{tmp_path}/inbox", output=f"{tmp_path}/out"
        )
