"""Apply recording corrections to previously stored observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct, when

from fieldobs.functions.dates import extract_date_part
from fieldobs.operators.grid import with_grid_cell
from fieldobs.operators.joins import join_sparse
from fieldobs.operators.uploads import RECORDING_FIELDS

# Corrections are ordered by these columns; the greatest takes precedence.
PRECEDENCE_COLUMNS = ("upload_order", "upload_line_no")

_REPLACED_COLUMNS = (
    *RECORDING_FIELDS[1:],
    "year",
    "month",
    "day",
    "n",
    "e",
    *PRECEDENCE_COLUMNS,
)


def get_latest_corrections(uploads: DataFrame) -> DataFrame:
    """Return the latest valid row per ``rec_id`` as a ``correction`` struct, with its date parts and grid square."""
    latest = max_by(
        struct(*RECORDING_FIELDS, *PRECEDENCE_COLUMNS), struct(*PRECEDENCE_COLUMNS)
    ).alias("winner")
    deduped = uploads.groupBy("rec_id").agg(latest).select("winner.*")
    dated = deduped.withColumns(
        {
            name: extract_date_part(index)
            for index, name in enumerate(("year", "month", "day"))
        }
    )
    return with_grid_cell(dated).select(
        "rec_id", struct(*_REPLACED_COLUMNS).alias("correction")
    )


def apply_corrections(observations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all observations, overwriting the recording-derived columns wherever a newer correction exists.

    Each observation stores the precedence of its last correction, so updates are idempotent and order-independent.
    """
    incoming = struct(
        *(col("correction")[name].alias(name) for name in PRECEDENCE_COLUMNS)
    )
    is_newer = isnotnull("correction") & (
        isnull("upload_line_no") | (incoming > struct(*PRECEDENCE_COLUMNS))
    )
    updates = {
        name: when(is_newer, col("correction")[name]).otherwise(col(name))
        for name in _REPLACED_COLUMNS
    }
    return (
        join_sparse(observations, corrections, "rec_id")
        .withColumns(updates)
        .select(*observations.columns)
    )
