"""Metric series of the quality history: gaps, outliers and forecasts.

A series is (EntityType_Key, Property_Key, Tag_Key, Metric_Key) with NULL
equal to NULL, identified by one ``series`` text column (the key columns as
JSON, which tells NULL from ''). Windows are partitioned by series, so a
partition holds one series' dates; the calendar of history dates is a
per-date table, and filling it in is an equi-join on a dense date index, not
a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_COLUMNS = ["EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key"]


def with_series(history: DataFrame) -> DataFrame:
    return history.withColumn("series", F.to_json(F.struct(*SERIES_COLUMNS)))


def history_dates(history: DataFrame) -> DataFrame:
    """``Date_Key, date_index``: the distinct history dates numbered from 0 in order."""
    dates = history.select("Date_Key").distinct()
    return dates.select("Date_Key", (F.row_number().over(Window.orderBy("Date_Key")) - 1).alias("date_index"))


def series_gaps(history: DataFrame) -> DataFrame:
    """Per series, every history date between its first and last date on which it has no row."""
    keyed = with_series(history)
    dates = history_dates(history)
    indexed = keyed.join(dates, "Date_Key")
    spans = indexed.groupBy("series", *SERIES_COLUMNS).agg(
        F.min("date_index").alias("first"), F.max("date_index").alias("last")
    )
    expected = spans.select(
        "series", *SERIES_COLUMNS, F.explode(F.sequence("first", "last")).alias("date_index")
    )
    present = indexed.select("series", "date_index").distinct()
    missing = expected.join(present, ["series", "date_index"], "left_anti").join(dates, "date_index")
    return missing.select(*SERIES_COLUMNS, F.col("Date_Key").alias("missing_date"))


def zscore_alerts(history: DataFrame, min_points: int = 5, threshold: float = 3.0) -> DataFrame:
    """Rows far from their series' own earlier values: |Value - mean| > threshold * sd.

    Mean and population standard deviation are over all earlier rows of the
    series, in date order; a row needs ``min_points`` earlier rows.
    """
    earlier = (
        Window.partitionBy("series").orderBy("Date_Key", "Key").rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = with_series(history).select(
        "*",
        F.count("Value").over(earlier).alias("__n"),
        F.avg("Value").over(earlier).alias("mean"),
        F.stddev_pop("Value").over(earlier).alias("__sd"),
    )
    flagged = stats.where(
        (F.col("__n") >= min_points)
        & (F.col("__sd") > 0)
        & (F.abs(F.col("Value") - F.col("mean")) > threshold * F.col("__sd"))
    )
    return flagged.select(
        "Key", "Date_Key", *SERIES_COLUMNS, "Value", "mean", ((F.col("Value") - F.col("mean")) / F.col("__sd")).alias("z")
    )


def linear_forecast(history: DataFrame, next_date: str, z: float = 1.96) -> DataFrame:
    """Least-squares line per series over its dates, evaluated at ``next_date``, with an interval.

    x is days since 1970-01-01. Sums are built-in aggregates, so each series
    is reduced map-side; a series with fewer than three points has no
    interval (NULL bounds), and the residual spread is the population standard
    deviation of the residuals.
    """
    keyed = with_series(history).withColumn("x", F.datediff(F.to_date("Date_Key"), F.lit("1970-01-01")).cast("double"))
    sums = keyed.groupBy("series", *SERIES_COLUMNS).agg(
        F.count("Value").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("Value").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("Value")).alias("sxy"),
        F.max("Date_Key").alias("last_date"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    residuals = keyed.join(fitted.select("series", "slope", "intercept"), "series").groupBy("series").agg(
        F.sqrt(F.avg(F.pow(F.col("Value") - (F.col("intercept") + F.col("slope") * F.col("x")), 2))).alias("spread")
    )
    x_next = F.datediff(F.to_date(F.lit(next_date)), F.lit("1970-01-01")).cast("double")
    forecast = F.col("intercept") + F.col("slope") * x_next
    out = fitted.join(residuals, "series")
    return out.select(
        *SERIES_COLUMNS,
        F.lit(next_date).alias("Date_Key"),
        F.col("n").cast("bigint").alias("points"),
        "last_date",
        forecast.alias("forecast"),
        F.when(F.col("n") >= 3, forecast - z * F.col("spread")).alias("lower"),
        F.when(F.col("n") >= 3, forecast + z * F.col("spread")).alias("upper"),
    )
