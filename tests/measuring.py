"""Measure shuffle volume from the runtime statistics of an executed query plan."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffled rows, excluding previously materialised stages."""
    rows.collect()
    with redirect_stdout(StringIO()) as plan:
        rows.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan.getvalue()
    )
    return int(sum(map(float, row_counts)))
