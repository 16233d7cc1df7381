"""Sessionization and position checks over each user's time-ordered recordings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    timestamp_seconds,
    when,
)

from fieldobs import rules
from fieldobs.functions.dates import start_epoch_seconds
from fieldobs.functions.geodesy import great_circle_km
from fieldobs.functions.numbers import double
from fieldobs.functions.predicates import in_box
from fieldobs.operators.joins import prepare_unbounded_lookup
from fieldobs.operators.ordering import with_neighbouring_rows, with_previous_row
from fieldobs.operators.scaling import with_columns_evaluated_once
from fieldobs.operators.sessions import (
    span_aggregates,
    merge_spans,
    time_slot,
    with_session_id,
)

OUTING_COUNT_COLUMNS = ("recordings", "point_counts")


def sessionize_detections(
    observations: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize cleaned observations by user and species, so that a bird singing all morning counts once.

    A recording uploaded with several start times can fall into several time slots. Tracking its previous slot
    ensures that the recording is counted only once per session.
    """
    keys = ["user_anon", "accepted_species"]
    max_prediction = F.max("prediction").alias("prediction")
    slots = (
        _with_start_time(observations)
        .selectExpr(
            *keys,
            "rec_id",
            "prediction",
            "start AS first_second",
            "start AS last_second",
            "1L AS observations",
        )
        .groupBy(*keys, "rec_id", time_slot(gap_seconds).alias("slot"))
        .agg(*span_aggregates(["observations"]), max_prediction)
        .withColumn(
            "slot_before",
            lag("slot").over(Window.partitionBy(*keys, "rec_id").orderBy("slot")),
        )
        .groupBy(*keys, "slot", "slot_before")
        .agg(
            *span_aggregates(["observations"]),
            max_prediction,
            count("*").alias("recordings"),
        )
    )
    already_counted = col("slot_before") >= time_slot(gap_seconds, "session")
    return (
        with_session_id(slots, keys, gap_seconds)
        .groupBy(*keys, timestamp_seconds("session").alias("first_at"))
        .agg(
            expr("timestamp_seconds(max(last_second)) AS last_at"),
            F.sum("observations").alias("observations"),
            F.sum(when(already_counted, 0).otherwise(col("recordings"))).alias(
                "recordings"
            ),
            F.max("prediction").alias("best_prediction"),
        )
    )


def outings(
    recordings: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's recordings into outings (``first_second`` to ``last_second``) by inactivity gap."""
    spans = _with_start_time(recordings.filter("user_anon IS NOT NULL")).selectExpr(
        "user_anon",
        "start AS first_second",
        "start AS last_second",
        "1L AS recordings",
        "if(rec_type = 'point', 1L, 0L) AS point_counts",
    )
    return merge_outings(spans, gap_seconds)


def merge_outings(
    spans: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge outings computed from separate batches of recordings."""
    return merge_spans(spans, ["user_anon"], gap_seconds, OUTING_COUNT_COLUMNS)


def find_implausible_jumps(
    recordings: DataFrame, *, km_per_hour: float = 300, slack_km: float = 10
) -> DataFrame:
    """Return recordings that imply an implausible travel speed since the same user's previous recording."""
    located = _with_start_time(
        recordings.filter("user_anon IS NOT NULL").filter(in_box(rules.GLOBAL_BOX))
    )
    tracks = located.select("user_anon", "start", "line_no", "rec_id", "lat", "lon")
    return (
        with_previous_row(tracks, "user_anon", ["start", "line_no"], ["lat", "lon"])
        .withColumn(
            "distance_km", great_circle_km("previous.lat", "previous.lon", "lat", "lon")
        )
        .selectExpr(
            "line_no",
            "previous.line_no AS previous_line_no",
            "user_anon",
            "rec_id",
            "start - previous.start AS seconds",
            "distance_km",
        )
        .filter(
            f"distance_km > {double(slack_km)} + seconds / {double(3600 / km_per_hour)}"
        )
    )


def suggest_position_repairs(
    recordings: DataFrame, *, km_per_hour: float = 300, slack_km: float = 10
) -> DataFrame:
    """Return recordings with suspect positions, with a ``reason`` and a suggested ``new_lat`` and ``new_lon``.

    A position is 'swapped' if swapping latitude and longitude puts it inside the national bounding box. After
    that correction, a 'wrong_fix' is too far from two mutually consistent reference fixes in the same outing: the
    previous and next fixes, or the nearest two at either end of the outing. The suggested position is that of
    the reference fix closer in time.
    """
    swapped = recordings.selectExpr(
        "*", "lat AS old_lat", "lon AS old_lon"
    ).withColumns({"lat": col("lon"), "lon": col("lat")})
    normalized = swapped.withColumn(
        "swapped", coalesce(in_box(), lit(False))
    ).withColumns(
        {
            "start": start_epoch_seconds(),
            **{
                axis: expr(f"if(swapped, {axis}, old_{axis})")
                for axis in ("lat", "lon")
            },
        }
    )
    fix_keys = ["user_anon", "start", "lat", "lon"]
    valid = normalized.filter("user_anon IS NOT NULL AND start IS NOT NULL").filter(
        in_box(rules.GLOBAL_BOX)
    )
    fixes = valid.groupBy(*fix_keys).agg(F.min("line_no").alias("line_no"))

    def is_too_far(a: str, b: str) -> Column:
        max_distance_km = expr(
            f"{double(slack_km)} + abs({a}.start - {b}.start) / {double(3600 / km_per_hour)}"
        )
        return (
            great_circle_km(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")
            > max_distance_km
        )

    def in_same_outing(start_index: int) -> str:
        gaps = (
            f"around[{index + 1}].start - around[{index}].start"
            for index in (start_index, start_index + 1)
        )
        return " AND ".join(f"{gap} <= {rules.SESSION_GAP_SECONDS}" for gap in gaps)

    reference_fixes = f"""CASE WHEN {in_same_outing(1)} THEN array(around[1], around[3])
                         WHEN {in_same_outing(0)} THEN array(around[0], around[1])
                         WHEN {in_same_outing(2)} THEN array(around[3], around[4]) END"""
    outliers = (
        with_neighbouring_rows(
            fixes, "user_anon", ["start", "line_no"], ["lat", "lon"], reach=2
        )
        .selectExpr(
            *fix_keys,
            "around[2] AS own",
            f"({reference_fixes})[0] AS one",
            f"({reference_fixes})[1] AS other",
        )
        .filter(
            is_too_far("own", "one")
            & is_too_far("own", "other")
            & ~is_too_far("one", "other")
        )
        .selectExpr(
            *fix_keys,
            "if(abs(one.start - start) <= abs(other.start - start), one, other) AS witness",
        )
    )
    return (
        normalized.join(prepare_unbounded_lookup(outliers), fix_keys, "left")
        .filter("swapped OR witness IS NOT NULL")
        .selectExpr(
            "line_no",
            "rec_id",
            "user_anon",
            "old_lat AS lat",
            "old_lon AS lon",
            "if(witness IS NULL, 'swapped', 'wrong_fix') AS reason",
            "coalesce(witness.lat, lat) AS new_lat",
            "coalesce(witness.lon, lon) AS new_lon",
        )
    )


def _with_start_time(rows: DataFrame) -> DataFrame:
    """Add ``start`` in epoch seconds and drop rows with an invalid date or time."""
    return with_columns_evaluated_once(rows, start=start_epoch_seconds()).filter(
        "start IS NOT NULL"
    )
