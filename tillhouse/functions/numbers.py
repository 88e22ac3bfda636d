"""Money totals, ratios and coordinate parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

MONEY_TOTAL_TYPE = "DECIMAL(33,2)"

_DIGITS = r"\d++(?:_\d++)*+"
_FLOAT_PATTERN = (
    rf"(?i)^\s*[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
    r"|inf|infinity|nan)\s*\z"
)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or null if all of them are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is zero.

    Decimal division would limit the quotient to six decimal places.
    """
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def parse_coordinate(text: str) -> Column:
    """Parse a string column as a double; malformed values become null.

    Surrounding whitespace, exponents, underscores between digits, 'nan' and 'inf' are accepted.
    The regex rejects JVM-specific literals such as '1.5d' and '0x1p3'.
    """
    return expr(f"""CASE WHEN NOT {text} RLIKE r'{_FLOAT_PATTERN}' THEN NULL
                 WHEN {text} ILIKE '%nan%' THEN DOUBLE('NaN')
                 ELSE try_cast(replace({text}, '_', '') AS DOUBLE) END""")
