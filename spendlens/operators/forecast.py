"""Forecasting each supplier's monthly spend three months ahead.

Spark aggregates invoices into one spend figure per supplier and month; each
supplier's monthly series (one value per month of its history, so bounded by
the date span, not the row count) is then forecast in a grouped pandas
function that blends the last year's mean level with the same calendar month
of earlier years.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators.trends import monthly_summary
from spendlens.sources.tables import SpendTables

_OUT = T.StructType(
    [T.StructField("vendor", T.StringType()), T.StructField("month", T.DateType()), T.StructField("forecast", T.DoubleType())]
)


def forecast_series(y: np.ndarray, horizon: int) -> np.ndarray:
    """Next ``horizon`` values of a monthly series: the mean of the last year's
    average and the same month's value (averaged over the last two years when
    there are two). The yearly mean damps noise; the seasonal term keeps the
    calendar shape."""
    n = len(y)
    level = y[-12:].mean()
    out = []
    for h in range(horizon):
        same = [y[n - k + h] for k in (12, 24) if 0 <= n - k + h < n]
        seasonal = float(np.mean(same)) if same else level
        out.append((level + seasonal) / 2)
    return np.array(out)


def _forecast_group(pdf: pd.DataFrame, horizon: int, min_months: int) -> pd.DataFrame:
    if len(pdf) < min_months:
        return pd.DataFrame(
            {"vendor": pd.Series([], dtype=object), "month": pd.Series([], dtype=object),
             "forecast": pd.Series([], dtype=float)}
        )
    pdf = pdf.sort_values("month")
    months = pd.PeriodIndex(pd.to_datetime(pdf["month"]), freq="M")
    full = pd.period_range(months.min(), months.max(), freq="M")
    y = pd.Series(pdf["total_spending"].astype(float).to_numpy(), index=months).reindex(full, fill_value=0.0)
    f = forecast_series(y.to_numpy(), horizon)
    ahead = pd.period_range(full.max() + 1, periods=horizon, freq="M")
    return pd.DataFrame(
        {"vendor": pdf["vendor"].iloc[0], "month": [p.to_timestamp().date() for p in ahead], "forecast": f}
    )


def forecast_history(history: DataFrame, horizon: int = 3, min_months: int = 12) -> DataFrame:
    """Forecast ``horizon`` months past each supplier's last month.

    ``history`` holds ``vendor``, ``month`` (first day) and ``total_spending``;
    months missing between the first and last count as zero spend.
    """
    h = history.select("vendor", "month", F.col("total_spending").cast("double").alias("total_spending"))
    return h.groupBy("vendor").applyInPandas(lambda pdf: _forecast_group(pdf, horizon, min_months), _OUT)


def spend_forecast(t: SpendTables, horizon: int = 3, min_months: int = 12) -> DataFrame:
    """Each supplier's spend for the three months after its last month."""
    return forecast_history(monthly_summary(t), horizon, min_months)
