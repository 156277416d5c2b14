"""Shared input handling for the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitywatch.operators.cleaning import prepare_entities
from entitywatch.plans.snapshots import snapshot_dates
from entitywatch.sources import tables

DEFAULT_AS_OF = "2025-01-24"


def raw_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_entity_snapshots(spark, tables_dir)


def clean_entities(spark: SparkSession, tables_dir: str, transforms=()) -> DataFrame:
    return prepare_entities(raw_entities(spark, tables_dir), transforms)


def marker_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_dates(tables.read_markers(spark, tables_dir))
