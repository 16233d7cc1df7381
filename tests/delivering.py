"""Convert Parquet input tables to their raw delivery formats without using Spark."""

import json
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq

_SEPARATORS = {
    "recordings.csv": ",",
    "identifications.csv": ",",
    "species_list.csv": ";",
    "app_species.csv": ";",
    "atlas_squares.csv": ";",
    "taxonomy.tsv": "\t",
}


def to_delimited_text(rows: list[dict], separator: str = ",") -> str:
    """Serialize rows as delimited text with a header. Strings are always quoted and nulls become empty fields."""

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}.get(
                str(value), str(value)
            )
        )

    lines = [
        separator.join(rows[0]),
        *(separator.join(map(format_field, row.values())) for row in rows),
    ]
    return "\n".join(lines) + "\n"


def deliver(parquet_dir: Path, output_dir: Path) -> Path:
    """Write the Parquet tables as raw delivery files and return ``output_dir``.

    Delimited files have their columns in reverse order and omit ``line_no`` and ``received_at``.
    """

    def read_rows(name: str) -> list[dict]:
        return sorted(
            pq.read_table(parquet_dir / f"{name}.parquet").to_pylist(),
            key=lambda row: row.get("line_no", 0),
        )

    def write_file(name: str, text: str) -> None:
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_bytes(text.encode())

    for file_name, separator in _SEPARATORS.items():
        rows = read_rows(Path(file_name).stem)
        columns = [
            name for name in reversed(rows[0]) if name not in ("line_no", "received_at")
        ]
        write_file(
            file_name,
            to_delimited_text(
                [{name: row[name] for name in columns} for row in rows], separator
            ),
        )
    write_file(
        "finnish_name_lines.tsv",
        "".join(row["line"] + "\n" for row in read_rows("finnish_name_lines")),
    )
    for file_name, lines in groupby(read_rows("upload_lines"), itemgetter("file_name")):
        write_file(
            f"upload_lines/{file_name}", "".join(row["line"] + "\r\n" for row in lines)
        )
    for name in ("square_documents", "prediction_documents"):
        for row in read_rows(name):
            write_file(f"{name}/{row['file_name']}", row["body"])
    write_file(
        "boundaries.geojson",
        json.dumps(
            {
                "type": "FeatureCollection",
                "features": _to_geojson_features(read_rows("boundaries")),
            }
        ),
    )
    return output_dir


def _to_geojson_features(vertices: list[dict]) -> list[dict]:
    regions = {}
    for vertex in sorted(
        vertices, key=itemgetter("polygon_no", "ring_no", "vertex_no")
    ):
        rings = regions.setdefault(vertex["name"], {}).setdefault(
            vertex["polygon_no"], {}
        )
        rings.setdefault(vertex["ring_no"], []).append([vertex["lon"], vertex["lat"]])
    features = []
    for name, polygons in regions.items():
        closed = [
            [points + points[:1] for points in rings.values()]
            for rings in polygons.values()
        ]
        geometry_type, coordinates = (
            ("Polygon", closed[0]) if len(closed) == 1 else ("MultiPolygon", closed)
        )
        features.append(
            {
                "properties": {"NAME": name, "rank": 1},
                "geometry": {"type": geometry_type, "coordinates": coordinates},
            }
        )
    return features
