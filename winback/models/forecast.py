"""Short-term daily revenue forecasts per category."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
)

from winback.domain import PURCHASE
from winback.functions.events import is_event, revenue
from winback.functions.numbers import money_sum
from winback.functions.times import date_of, timestamp_lit
from winback.plans.execution import materialize

HALF_LIFE_DAYS = 28

# Ridge penalty that shrinks the trend and weekday coefficients towards zero, in equivalent days of data.
SHRINKAGE = 3.0


def forecast_revenue(events: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` revenue from ``start_date`` for every category with earlier sales.

    Per-category revenue is too noisy to estimate trend or weekly seasonality, so both are fitted on total revenue and
    the forecast is allocated by category share. The full history is used, weighted with a four-week half-life.
    """
    end = datetime.combine(start_date + timedelta(days=days), time.min)
    purchases = events.filter(
        is_event(PURCHASE) & (col("event_ts") < timestamp_lit(end))
    )
    day_no = datediff(date_of("event_ts"), lit(start_date))
    daily = purchases.groupBy(
        col("product_category").alias("category"), day_no.alias("day_no")
    ).agg(revenue())
    daily = materialize(daily, "daily-revenue")

    day_no = col("day_no")
    # Cast to decimal so the sum does not depend on row order.
    weighted_revenue = when(
        day_no < 0, col("revenue") * 2 ** (day_no / HALF_LIFE_DAYS)
    ).cast("decimal(38,18)")
    revenue_by_day = dict(
        sorted(daily.filter(day_no < 0).groupBy(day_no).agg(F.sum("revenue")).collect())
    )
    weighted_total = sum(
        float(amount) * 2 ** (day / HALF_LIFE_DAYS)
        for day, amount in revenue_by_day.items()
    )
    scale_factors = (
        _forecast_total_revenue(revenue_by_day, days) / weighted_total
        if weighted_total > 0
        else np.zeros(days)
    )

    categories = daily.groupBy("category").agg(
        F.min(day_no).alias("first_sale"),
        F.sum(weighted_revenue).cast("double").alias("recent"),
        array(
            *(money_sum(when(day_no == day, col("revenue"))) for day in range(days))
        ).alias("actuals"),
    )
    forecast_rows = categories.filter("first_sale < 0").select(
        "*", posexplode("actuals").alias("day_no", "actual")
    )
    return forecast_rows.select(
        "category",
        date_add(lit(start_date), day_no).alias("forecast_date"),
        greatest(col("recent") * lit(scale_factors.tolist())[day_no], lit(0.0)).alias(
            "forecast"
        ),
        "actual",
    )


def _forecast_total_revenue(revenue_by_day: dict, days: int) -> np.ndarray:
    """Forecast total daily revenue with a recency-weighted ridge regression on time and weekday."""

    def build_design_matrix(day_nos: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(day_nos)), day_nos / HALF_LIFE_DAYS, np.eye(7)[day_nos % 7]]
        )

    past_days = np.arange(min(revenue_by_day), 0)
    targets = np.array([float(revenue_by_day.get(day, 0)) for day in past_days])
    inputs = build_design_matrix(past_days)
    weighted_inputs = inputs.T * 0.5 ** (-past_days / HALF_LIFE_DAYS)
    penalty = np.diag([0.0] + [SHRINKAGE] * (inputs.shape[1] - 1))
    coefficients = np.linalg.solve(
        weighted_inputs @ inputs + penalty, weighted_inputs @ targets
    )
    return np.maximum(build_design_matrix(np.arange(days)) @ coefficients, 0.0)
