"""Numeric helpers for cases where exact floating-point behaviour matters."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# At or above this magnitude, consecutive doubles are more than 0.01 apart, so rounding to hundredths is a no-op.
_MAX_ROUNDABLE_MAGNITUDE = 2.0**46


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal; a bare ``0.9`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def round_hundredths(column: str) -> Column:
    """Round the stored binary value to two decimals, ties to even, as Python does: 2.675 gives 2.67.

    Spark's built-in rounding uses the decimal representation and would give 2.68. Multiplying by 100 can turn a
    near-tie into a tie, so the product's rounding error is recovered using 100 = 64 + 32 + 4, where every step is
    exact, and the sign of the error breaks the tie.
    """
    scaled = f"({column} * 100)"
    error = f"(({column} * 64 - {scaled}) + {column} * 32) + {column} * 4"
    return expr(
        f"""CASE WHEN abs({column}) >= {double(_MAX_ROUNDABLE_MAGNITUDE)} THEN {column}
                 WHEN abs({scaled} - rint({scaled})) = 0.5D THEN rint({scaled} + signum({error}) / 2) / 100
                 ELSE rint({scaled}) / 100 END"""
    )
