"""Row-level expressions used by the models, all built-in Spark functions.

Each returns a ``Column``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _c(x: ColumnLike) -> Column:
    return F.col(x) if isinstance(x, str) else x


def cast_types(col: ColumnLike, to: str | T.DataType) -> Column:
    """Cast to integer, timestamp, date or text; a date becomes ISO ``YYYY-MM-DD`` text."""
    c = _c(col)
    if to in ("date_text", "iso_date"):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast(to)


def coalesce_preferred(*cols: ColumnLike) -> Column:
    """First non-NULL value, in source-priority order."""
    return F.coalesce(*[_c(c) for c in cols])


def blank_to_null(col: ColumnLike) -> Column:
    """Trim spaces; empty text becomes NULL."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def classify(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the first true condition wins, else ``default``."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), F.nullif(_c(den).cast("double"), F.lit(0.0)))


def round_measure(col: ColumnLike, digits: int = 1) -> Column:
    """Round half away from zero to ``digits`` decimals (NaN and NULL pass through)."""
    return F.round(_c(col), digits)


def percent_of(part: ColumnLike, whole: ColumnLike, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero, as a double; NULL when ``whole`` is 0.

    Computed in whole numbers and rounded once, so neither an exact tie
    (1,799 of 2,000 is 89.95) nor a share just below one is moved.
    """
    dec = T.DecimalType(36, 0)
    num, den = _c(part).cast(dec), F.nullif(_c(whole).cast(dec), F.lit(0).cast(dec))
    steps = F.call_function("div", F.abs(num) * (200 * 10**digits) + F.abs(den), F.abs(den) * 2)
    return F.signum(num) * F.signum(den) * steps.cast("double") / float(10**digits)


def _rounded_once(col: ColumnLike, kind: str, digits: int, window: WindowSpec | None = None) -> Column:
    def total_of(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    c, decimal = _c(col), T.DecimalType(38, 18)
    # Doubles are taken as the decimals they print as. NaN, infinities and numbers of 16 digits and more before the
    # point, which have hardly any decimals to round, are added up as doubles, where NaN wins.
    fits = F.abs(c) < F.lit(1e15)
    exact, plain = (F.try_sum, F.sum) if kind == "sum" else (F.try_avg, F.avg)
    total, rough = F.round(total_of(exact(F.when(fits, c).cast(decimal))), digits).cast("double"), F.round(total_of(plain(c)), digits)
    return F.when(total_of(F.count_if(~fits)) > 0, rough).otherwise(F.coalesce(total, rough))


def exact_sum(col: ColumnLike, digits: int = 1, window: WindowSpec | None = None) -> Column:
    """Aggregate (over ``window``, if given): the sum, rounded once, half away from zero, to ``digits`` decimals.

    Decimal addition is associative, so the result does not depend on how rows
    are partitioned, and a sum exactly on a tie rounds away from zero. NaN in
    the group makes the result NaN; NULL when no value.
    """
    return _rounded_once(col, "sum", digits, window)


def exact_mean(col: ColumnLike, digits: int = 1) -> Column:
    """Aggregate: the mean, rounded like :func:`exact_sum`."""
    return _rounded_once(col, "avg", digits)


def relative_difference(a: ColumnLike, base: ColumnLike) -> Column:
    """``abs(a - base) / base``; NULL when ``base`` is 0 or NULL."""
    return safe_ratio(F.abs(_c(a).cast("double") - _c(base).cast("double")), base)


def count_non_null_columns(cols: Sequence[ColumnLike]) -> Column:
    """How many of ``cols`` hold a value in this row, as an int."""
    if not cols:
        return F.lit(0)
    total = None
    for c in cols:
        term = _c(c).isNotNull().cast("int")
        total = term if total is None else total + term
    return total


def shift_days(col: ColumnLike, n: int) -> Column:
    """Date ``n`` days later (earlier when negative)."""
    return F.date_add(_c(col), n)


def in_reference_window(year: ColumnLike, as_of_year: int, lag_years: int, width_years: int) -> Column:
    """Whether ``year`` lies in ``[as_of - lag - width + 1, as_of - lag]``, both ends included."""
    last = as_of_year - lag_years
    first = last - width_years + 1
    return _c(year).between(F.lit(first), F.lit(last))


def reference_window(as_of_year: int, lag_years: int, width_years: int) -> tuple[int, int]:
    last = as_of_year - lag_years
    return last - width_years + 1, last


def date_spine(start: ColumnLike, end: ColumnLike) -> Column:
    """Array of every date from ``start`` to ``end``, both included (empty if reversed)."""
    s, e = _c(start).cast("date"), _c(end).cast("date")
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast(T.ArrayType(T.DateType())))

