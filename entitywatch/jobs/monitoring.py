"""Jobs that watch the upserted metric history: gaps, outliers and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.warehouse import FACT_DATA_QUALITY_SQL, fact_data_quality
from entitywatch.operators import series

# Oracle template over any metric history: dates a series skips between its first and last date.
SERIES_GAPS_TEMPLATE = """
with h as ({history}),
d as (select distinct Date_Key from h),
s as (select EntityType_Key, Property_Key, Tag_Key, Metric_Key, min(Date_Key) f, max(Date_Key) l from h group by all)
select s.EntityType_Key, s.Property_Key, s.Tag_Key, s.Metric_Key, d.Date_Key
from s join d on d.Date_Key between s.f and s.l
where not exists (select 1 from h where h.Date_Key = d.Date_Key
                  and h.EntityType_Key is not distinct from s.EntityType_Key
                  and h.Property_Key is not distinct from s.Property_Key
                  and h.Tag_Key is not distinct from s.Tag_Key
                  and h.Metric_Key is not distinct from s.Metric_Key)
"""

# Oracle template: values more than three population standard deviations from earlier values.
ZSCORE_ALERTS_TEMPLATE = """
with h as ({history}),
w as (select *, count(Value) over p as n, avg(Value) over p as mean, stddev_pop(Value) over p as sd from h
      window p as (partition by EntityType_Key, Property_Key, Tag_Key, Metric_Key order by Date_Key, Key
                   rows between unbounded preceding and 1 preceding))
select Key, Date_Key, EntityType_Key, Property_Key, Tag_Key, Metric_Key, Value, mean, (Value - mean) / sd
from w where n >= 5 and sd > 0 and abs(Value - mean) > 3 * sd
"""

# Oracles over the upserted history.
METRIC_SERIES_GAPS_SQL = SERIES_GAPS_TEMPLATE.format(history=FACT_DATA_QUALITY_SQL)
METRIC_ZSCORE_ALERTS_SQL = ZSCORE_ALERTS_TEMPLATE.format(history=FACT_DATA_QUALITY_SQL)


def metric_series_gaps(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Metric series of the upserted history that skip dates on which other series have values."""
    return series.series_gaps(fact_data_quality(spark, tables_dir, warehouse_dir))


def metric_zscore_alerts(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Metric values far (over three standard deviations) from the same series' earlier values."""
    return series.zscore_alerts(fact_data_quality(spark, tables_dir, warehouse_dir))


def next_snapshot_date(history: DataFrame) -> str:
    """The last history date plus the gap between the last two history dates (one day if only one)."""
    last_two = [r[0] for r in history.select("Date_Key").distinct().orderBy(F.desc("Date_Key")).limit(2).collect()]
    last = dt.date.fromisoformat(last_two[0])
    gap = (last - dt.date.fromisoformat(last_two[1])).days if len(last_two) > 1 else 1
    return (last + dt.timedelta(days=max(gap, 1))).isoformat()


def metric_forecast(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Forecast every metric series for the next snapshot date with a 95% interval (linear trend)."""
    history = fact_data_quality(spark, tables_dir, warehouse_dir)
    return series.linear_forecast(history, next_snapshot_date(history))
