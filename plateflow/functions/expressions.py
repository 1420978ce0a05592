"""Native column expressions used across jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.schemas import MONEY

# A money amount as text: optional sign, digits and at most one decimal point with digits on at
# least one side. Anything else (NaN, inf, thousands separators, words) is not an amount.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# White space that surrounds values in exports.
WHITE_SPACE = " \t\n\r\f\v"

_EXACT = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without white space around it."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim white space, lower-case, and turn empty text into NULL."""
    return F.nullif(F.lower(strip(c)), F.lit(""))


def parse_amount(c: Column | str) -> Column:
    """Parse amount text to ``decimal(18,2)``, rounding half away from zero; junk becomes NULL."""
    text = strip(c)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_flag(c: Column | str) -> Column:
    """Parse ``True``/``False`` text in any case; anything else becomes NULL."""
    text = F.lower(strip(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded to 2 places half away from zero, as a double; NULL when ``d`` is 0.

    Both sides become exact decimals, so the quotient keeps 14 decimals before the final rounding
    and a value just below a rounding boundary is never pushed over it.
    """
    n = _col(numerator).cast(_EXACT) * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(n, _col(denominator).cast(_EXACT)), 2).cast("double")


def amount_pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` for decimal amounts, rounded to 2 places, as a double; NULL if 0."""
    scaled = _col(part) * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(scaled, _col(whole)), 2).cast("double")


def exact_mean_money(c: Column | str) -> Column:
    """Aggregate: mean of non-NULL amounts, rounded to cents half away from zero; NULL if none."""
    value = _col(c)
    return F.round(F.try_divide(F.sum(value), F.count(value).cast(_EXACT)), 2).cast(MONEY)


def round_money(c: Column | str) -> Column:
    """Round to cents half away from zero and type as ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast(MONEY)


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def month_label(d: Column | str, pattern: str = "yyyy-MM-01") -> Column:
    """Month of a date as text, such as ``2024-03-01`` or, with ``yyyy-MM``, ``2024-03``."""
    return F.date_format(_col(d), pattern)


def step_position(event_type: Column | str, steps: Sequence[str]) -> Column:
    """1-based position of the type in ``steps``; 0 when it is not a step, NULL when NULL."""
    return F.array_position(F.array(*[F.lit(s) for s in steps]), _col(event_type)).cast("int")


def tier(count: Column | str, levels: Sequence[tuple[int, str]], default: str | None) -> Column:
    """Label a count by the first ``(minimum, label)`` it reaches; ``default`` otherwise."""
    n = _col(count)
    expr = None
    for minimum, label in levels:
        expr = (F.when(n >= minimum, F.lit(label)) if expr is None
                else expr.when(n >= minimum, F.lit(label)))
    return expr.otherwise(F.lit(default)) if default is not None else expr
