"""Helpers for building small test inputs. All values are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldobs.sources import inputs

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)

# Defaults for columns that a test omits: a valid, high-confidence observation in grid square 667:338.
_COLUMN_DEFAULTS = {
    "rec_id": "r1",
    "user_anon": "u1",
    "date": "2024-06-01",
    "time": "05:00:00",
    "year": 2024,
    "month": 6,
    "day": 1,
    "len": 60.0,
    "rec_type": "direct",
    "lat": 60.1699,
    "lon": 24.9384,
    "n": 667,
    "e": 338,
    "result_id": "i1",
    "species": "Avis una",
    "accepted_species": "Avis una",
    "identifier": "T.1",
    "prediction": 0.99,
    "song_start": 3.0,
    "model_version": "m1",
    "received_at": NOON,
}


def make_arrow_table(input_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an input table. Mappings are filled in with defaults and line numbers; tuples must supply every column."""
    schema = to_arrow_schema(inputs.INPUTS_BY_NAME[input_name].schema)
    records = [
        (
            {**_COLUMN_DEFAULTS, "line_no": line_no, **row}
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=True))
        )
        for line_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, input_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(input_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> Path:
    """Write each input table as Parquet under ``data_dir`` and return that directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return data_dir


def make_ring(
    name: str, polygon_no: int, ring_no: int, points: Iterable[tuple[float, float]]
) -> list[tuple]:
    """Build the boundary rows of a polygon ring from (lon, lat) points."""
    return [
        (name, polygon_no, ring_no, 3 * index, lon, lat)
        for index, (lon, lat) in enumerate(points)
    ]


def file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# These settings spread even small inputs across many shuffle partitions.
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
