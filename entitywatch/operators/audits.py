"""Checks of a stored metric history: against its own rules, and against what the snapshots give today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.functions.labels import metric_row_key
from entitywatch.operators.metrics import COUNT_METRIC, FACT_COLUMNS, UNIQUENESS_METRIC

#: Values that differ by less than this share of the greater one are the same.
TOLERANCE = 1e-9


def _known(rows: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``column`` is among the keys of a dimension, which is a small table."""
    members = keys.select(F.col(keys.columns[0]).alias(f"__{flag}")).distinct()
    return rows.join(members, F.col(column) == F.col(f"__{flag}"), "left").withColumn(flag, F.col(f"__{flag}").isNotNull()).drop(f"__{flag}")


def audit_history(history: DataFrame, type_dim: DataFrame, tag_dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct history row and ``problem``; sound rows give none.

    - ``wrong_key``: the key is not the one that the other columns give.
    - ``shared_key``: another row has the same key.
    - ``unknown_type``, ``unknown_tag``, ``unknown_metric``: not in the dimension or catalogue.
    - ``wrong_dimensions``: a count has a property, or not exactly one of type
      and tag; a uniqueness has a tag, or no property.
    - ``wrong_value``: a count is not a whole number from 1 on; a uniqueness
      is not above 0 and at most 1.
    """
    rows = history.select(*FACT_COLUMNS).distinct()
    shared = rows.groupBy("Key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("Key").alias("__shared"))
    rows = rows.join(shared, F.col("Key").eqNullSafe(F.col("__shared")), "left")
    rows = _known(rows, type_dim.select("Key"), "EntityType_Key", "type_known")
    rows = _known(rows, tag_dim.select("Key"), "Tag_Key", "tag_known")
    rows = _known(rows, catalog.select("metric_key"), "Metric_Key", "metric_known")

    has = {c: F.col(f"{c}_Key").isNotNull() for c in ("EntityType", "Property", "Tag")}
    is_count, is_ratio = (F.col("Metric_Key") == metric for metric in (COUNT_METRIC, UNIQUENESS_METRIC))
    whole, share = (F.col("Value") >= 1) & (F.col("Value") % 1 == 0), (F.col("Value") > 0) & (F.col("Value") <= 1)
    parts = [F.col(c) for c in FACT_COLUMNS[1:-1]]
    rules: dict[str, Column] = {
        "wrong_key": ~F.col("Key").eqNullSafe(metric_row_key(*parts)),
        "shared_key": F.col("__shared").isNotNull(),
        "unknown_type": has["EntityType"] & ~F.col("type_known"),
        "unknown_tag": (F.col("Tag_Key") != "") & ~F.col("tag_known"),
        "unknown_metric": ~F.col("metric_known"),
        "wrong_dimensions": (is_count & (has["Property"] | (has["EntityType"] == has["Tag"]))) | (is_ratio & (has["Tag"] | ~has["Property"])),
        "wrong_value": (is_count & ~F.coalesce(whole, F.lit(False))) | (is_ratio & ~F.coalesce(share, F.lit(False))),
    }
    problems = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.select(*FACT_COLUMNS, F.explode(problems).alias("problem"))


def reconcile_history(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Compare stored metric rows with freshly computed ones by ``Key``.

    ``status`` is ``same``, ``stale`` (the values differ), ``left_over`` (only
    stored) or ``missing`` (only computed). The other columns come from the
    stored row where there is one.
    """
    old, new = stored.distinct().alias("old"), current.alias("new")
    joined = old.join(new, F.col("old.Key") == F.col("new.Key"), "full")
    is_old, is_new = F.col("old.Metric_Key").isNotNull(), F.col("new.Key").isNotNull()
    a, b = F.col("old.Value"), F.col("new.Value")
    close = F.abs(a - b) <= F.lit(TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    status = F.when(~is_new, "left_over").when(~is_old, "missing").when(close, "same").otherwise("stale")
    keys = [F.when(is_old, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in FACT_COLUMNS[:-1]]
    return joined.select(*keys, a.alias("stored_value"), b.alias("new_value"), status.alias("status"))
