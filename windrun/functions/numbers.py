"""Column functions for cleaning and parsing numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this tolerance are treated as floating-point error, e.g. the cosine of 90 degrees.
EPSILON = 1e-9


def nan_to_null(value: str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any `>` comparison."""
    return F.expr(f"nanvl({value}, NULL)")


def zero_if_tiny(value: str) -> Column:
    """Return the value, or exactly 0 if its magnitude is below `EPSILON`."""
    return F.expr(f"IF(abs({value}) < {EPSILON}, 0D, {value})")


def whole_number(text: str) -> Column:
    """Parse a digit string with optional comma separators as an int; return null for anything else."""
    digits_sql = f"replace({text}, ',')"
    return F.expr(
        rf"IF({digits_sql} RLIKE r'^\d+\z', try_cast({digits_sql} AS int), NULL)"
    )
