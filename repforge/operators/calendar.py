"""Reporting-calendar operators: month-to-day spreads, weekly cut-offs, periods.

All of them are projections and generators over the input rows; the month
spread uses ``explode(sequence(...))`` rather than a days x dimensions cross
join, so its only shuffle is the de-duplication before the explode.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repforge.functions.dates import cutoff_date


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of a table, in order, except ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def spread_month_to_days(
    df: DataFrame,
    month: str,
    dimensions: Sequence[str],
    measures: Sequence[str] | None = None,
    dedupe: bool = True,
    day_column: str = "days",
) -> DataFrame:
    """Spread monthly measures evenly over the days of each row's month.

    Rows are projected to ``month, dimensions, measures``.  With ``dedupe``
    (the default) identical projected rows collapse into one before the spread,
    as the monthly report semantics ask; ``dedupe=False`` keeps every row and
    so conserves totals.  Each remaining row yields one row per day of its
    calendar month with ``<measure>_day = measure / month_length`` as a double
    (NULL stays NULL) and ``month_length``.  Nothing is aggregated.

    Output columns: ``days, *dimensions, *<measure>_day, month_length``.
    """
    dims = list(dimensions)
    meas = list(measures) if measures is not None else numeric_columns(df, exclude=dims + [month])
    first = F.trunc(F.to_date(_q(month)), "month")
    proj = df.select(first.alias("_month"), *[_q(d) for d in dims], *[_q(m) for m in meas])
    if dedupe:
        proj = proj.distinct()
    last = F.last_day(F.col("_month"))
    length = F.dayofmonth(last)
    spread = proj.select(
        F.explode(F.sequence(F.col("_month"), last)).alias(day_column),
        *[_q(d) for d in dims],
        *[(_q(m).cast("double") / length).alias(f"{m}_day") for m in meas],
        length.cast("int").alias("month_length"),
    )
    return spread


def spread_back_join(
    df: DataFrame,
    month: str,
    dimensions: Sequence[str],
    measures: Sequence[str] | None = None,
    source_columns: Sequence[str] | None = None,
    day_column: str = "days",
) -> DataFrame:
    """Daily spread of monthly rows, each joined back to every row of the same dimensions and month.

    Dimensions match null-safely.  Repeated rows match each time, so k rows for
    one dimension value and month give k squared rows per day when their
    figures differ.  The join runs on monthly rows and only its result is
    spread over the days.
    """
    dims = list(dimensions)
    meas = list(measures) if measures is not None else numeric_columns(df, exclude=dims + [month])
    cols = list(source_columns) if source_columns is not None else [c for c in df.columns if c not in dims]
    first = F.trunc(F.to_date(_q(month)), "month")
    monthly = df.select(first.alias("_month"), *[_q(c) for c in dims + meas]).distinct()
    # Fresh names keep the two sides of the self-join apart.
    source = df.select(first.alias("_s_month"), *[_q(d).alias(f"_s_d_{i}") for i, d in enumerate(dims)],
                       *[_q(c).alias(f"_s_c_{i}") for i, c in enumerate(cols)])
    same = [F.col("_month") == F.col("_s_month"), *[_q(d).eqNullSafe(F.col(f"_s_d_{i}")) for i, d in enumerate(dims)]]
    back = [f"_s_c_{i}" for i in range(len(cols))]
    daily = spread_month_to_days(monthly.join(source, same), "_month", [*dims, *back], meas, dedupe=False, day_column=day_column)
    shown = [c for c in daily.columns if c not in back]
    return daily.select(*[_q(c) for c in shown], *[_q(b).alias(c) for b, c in zip(back, cols)])


def reporting_calendar(
    spark: SparkSession,
    start,
    end,
    control_day="thursday",
    lag: int = 2,
) -> DataFrame:
    """One row per date in ``[start, end]``: ``date, cutoff_date, report_date``.

    The cut-off weekday is the control day minus the lag (wrapping across
    Monday).  Each date maps to the next cut-off on or after it; dates after
    the last cut-off in the range take that last one; ``report_date`` is the
    cut-off plus the lag.  A range with no cut-off gives NULLs.
    """
    s = _dt.date.fromisoformat(str(start))
    e = _dt.date.fromisoformat(str(end))
    if s > e:
        raise ValueError("start must not be after end")
    n = (e - s).days + 1
    days = spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date"))
    cut = cutoff_date(F.col("date"), control_day, lag, s, e)
    return days.select("date", cut.alias("cutoff_date"), F.date_add(cut, lag).alias("report_date"))


def label_reporting_week(
    df: DataFrame,
    day: Column | str,
    start,
    end,
    control_day="thursday",
    lag: int = 2,
) -> DataFrame:
    """Add ``cutoff_date`` and ``report_date`` for a date column, without any join."""
    d = F.col(day) if isinstance(day, str) else day
    cut = cutoff_date(d, control_day, lag, start, end)
    return df.withColumns({"cutoff_date": cut, "report_date": F.date_add(cut, lag)})


def reporting_periods(df: DataFrame, as_of: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Two rows per input row: the previous full month and the month to date.

    ``period`` is ``'previous_month'`` (first to last day of the month before
    the as-of month) or ``'month_to_date'`` (first day of the as-of month to
    the as-of date).  Both ends are inclusive.
    """
    d = F.to_date(F.col(as_of) if isinstance(as_of, str) else as_of)
    this_month = F.trunc(d, "month")
    prev_month = F.add_months(this_month, -1)
    periods = F.array(
        F.struct(F.lit("previous_month").alias("period"), prev_month.alias("period_start"),
                 F.date_sub(this_month, 1).alias("period_end")),
        F.struct(F.lit("month_to_date").alias("period"), this_month.alias("period_start"),
                 d.alias("period_end")),
    )
    return df.select(*[_q(k) for k in keep], d.alias("as_of"), F.inline(periods)).select(
        *[_q(k) for k in keep], "period", "as_of", "period_start", "period_end"
    )


def tag_project(df: DataFrame, period: Column | str) -> DataFrame:
    """Add ``period_start`` and ``period_end``: first and last day of the period's month."""
    d = F.to_date(F.col(period) if isinstance(period, str) else period)
    return df.withColumns({"period_start": F.trunc(d, "month"), "period_end": F.last_day(d)})
