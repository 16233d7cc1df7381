"""Sessionization of activity by inactivity gap.

Activity is given as spans from ``first_second`` to ``last_second``; a single event is a zero-length span.
Spans are pre-aggregated into time slots before windowing, so the time range bounds the row count even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def time_slot(gap_seconds: int, time_column: str = "first_second") -> Column:
    """Return the time slot index. Slots are short enough that all spans starting in one belong to the same session."""
    return expr(f"floor({time_column} / {gap_seconds + 1})")


def span_aggregates(sum_columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that merge a group of spans into one and sum ``sum_columns``."""
    bound_exprs = [
        "min(first_second) AS first_second",
        "max(last_second) AS last_second",
    ]
    return [
        expr(aggregate)
        for aggregate in (
            *bound_exprs,
            *(f"sum({name}) AS {name}" for name in sum_columns),
        )
    ]


def with_session_id(
    slots: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session``, the session's first second, to spans already aggregated by key and time slot."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_second"
    previous_max_end = f"max(last_second) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        slots.withColumn(
            "_opening",
            expr(
                f"if(first_second - {previous_max_end} <= {gap_seconds}, NULL, first_second)"
            ),
        )
        .withColumn("session", expr(f"max(_opening) OVER ({window_spec})"))
        .drop("_opening")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing ``sum_columns``."""
    slots = spans.groupBy(*keys, time_slot(gap_seconds)).agg(
        *span_aggregates(sum_columns)
    )
    return (
        with_session_id(slots, keys, gap_seconds)
        .groupBy(*keys, "session")
        .agg(*span_aggregates(sum_columns))
        .drop("session")
    )
