"""Read region boundaries from GeoJSON, which any GIS tool can export from a shapefile."""

from pyspark.sql import DataFrame, SparkSession

_GEOMETRY_SCHEMA = "struct<type: string, coordinates: string>"
_FEATURES_SCHEMA = f"features array<struct<properties: map<string, string>, geometry: {_GEOMETRY_SCHEMA}>>"


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON feature collections and return one row per vertex of each named polygon feature.

    The name comes from the 'name' or 'NAME' property; features with the same name form a single region.
    GeoJSON closes each ring by repeating its first vertex; that duplicate is dropped.
    """
    features_df = spark.read.json(
        path, schema=_FEATURES_SCHEMA, multiLine=True, mode="FAILFAST"
    ).selectExpr("inline(features)")
    polygons_df = features_df.selectExpr(
        "coalesce(properties['name'], properties['NAME']) AS name",
        """posexplode(from_json(
               CASE geometry.type WHEN 'Polygon' THEN '[' || geometry.coordinates || ']'
                                  WHEN 'MultiPolygon' THEN geometry.coordinates END,
               'array<array<array<array<double>>>>')) AS (part, rings)""",
    ).filter("name IS NOT NULL")
    return (
        polygons_df.selectExpr(
            "name",
            "row_number() OVER (PARTITION BY name ORDER BY part, rings) - 1 AS polygon_no",
            "rings",
        )
        .selectExpr("name", "polygon_no", "posexplode(rings) AS (ring_no, ring)")
        .filter("size(ring) > 1")
        .selectExpr(
            "name",
            "polygon_no",
            "ring_no",
            "posexplode(slice(ring, 1, size(ring) - 1)) AS (vertex_no, point)",
        )
        .selectExpr(
            "name",
            "polygon_no",
            "ring_no",
            "vertex_no",
            "point[0] AS lon",
            "point[1] AS lat",
        )
    )
