"""Row filter predicates. All reject null and NaN, even though Spark orders NaN above every number."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from fieldobs.functions.numbers import double
from fieldobs.rules import BREEDING_MONTHS, NATIONAL_BOX, BoundingBox


def confidence_at_least(threshold: float) -> Column:
    return expr(f"prediction >= {double(threshold)} AND NOT isnan(prediction)")


def confidence_above(threshold: float) -> Column:
    return expr(f"prediction > {double(threshold)} AND NOT isnan(prediction)")


def confidence_is_valid() -> Column:
    return expr("prediction >= 0 AND prediction <= 1")


def has_position() -> Column:
    return expr(
        "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"
    )


def in_box(box: BoundingBox = NATIONAL_BOX) -> Column:
    return expr(
        f"lat >= {double(box.lat_min)} AND lat <= {double(box.lat_max)} "
        f"AND lon >= {double(box.lon_min)} AND lon <= {double(box.lon_max)}"
    )


def in_months(months: Sequence[int] = BREEDING_MONTHS) -> Column:
    return col("month").isin(*months)
