"""Shared column expressions: blank tests, date parts, rounding, ranking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonblank(c: Column | str) -> Column:
    """Not NULL and not the empty string; no trimming."""
    c = _c(c)
    return c.isNotNull() & (c != "")


def parse_invoice_date(c: Column | str) -> Column:
    """First ten characters read as ``yyyy-MM-dd``; NULL when that is no date."""
    return F.try_to_date(F.substring(_c(c), 1, 10), "yyyy-MM-dd")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def week_number(d: Column | str) -> Column:
    """Monday-based week of the calendar year as two digits, ``00`` to ``53``.

    Days before the year's first Monday fall in week ``00``; this is not the
    ISO week.
    """
    d = _c(d)
    n = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.lpad(n.cast("string"), 2, "0")


# Season names in their report order; December joins the same year's winter.
SEASONS = ["Winter", "Spring", "Summer", "Fall", "Unknown"]


def season(d: Column | str) -> Column:
    m = F.month(_c(d))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
        .otherwise("Unknown")
    )


def season_rank(s: Column | str) -> Column:
    """Position of a season name in report order, 1 for Winter."""
    return F.array_position(F.array(*[F.lit(x) for x in SEASONS]), _c(s)).cast("int")


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even (as NumPy does)."""
    scale = float(10**digits)
    return F.rint(_c(c).cast("double") * F.lit(scale)) / F.lit(scale)


def mean_of(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double: exact sum, then divide."""
    c = _c(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ellipsize(c: Column | str, n: int) -> Column:
    """The text if at most ``n`` characters, else its first ``n`` and ``...``."""
    c = _c(c)
    return F.when(F.length(c) <= n, c).otherwise(F.concat(F.substring(c, 1, n), F.lit("...")))


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Iterable[Column],
    k: int | None,
    rank_col: str = "rank",
    keep_rank: bool = True,
) -> DataFrame:
    """Rows ranked ``1..k`` within each key group (all rows when ``k`` is None).

    ``row_number`` with a bound lets Spark plan a partial ``WindowGroupLimit``
    before the shuffle, so a hot group never travels whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out if keep_rank else out.drop(rank_col)


def vendor_filter(df: DataFrame, vendors: Sequence[str] | None, col: str = "vendor") -> DataFrame:
    """Rows of non-blank vendors, restricted to ``vendors`` when given."""
    out = df.where(nonblank(col))
    if vendors is not None:
        out = out.where(F.col(col).isin(list(vendors)))
    return out


def money(c: Column | str, precision: int = 38) -> Column:
    return _c(c).cast(f"decimal({precision},4)")
