"""Jobs over single records: duplicates merged, source records traced, copies without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import raw_entities
from entitywatch.operators import golden, metrics, remediation
from entitywatch.operators.cleaning import latest_snapshot_id, prepare_entities, rows_of_snapshot
from entitywatch.operators.origins import deleted_ids, duplicate_clusters, source_records
from entitywatch.operators.pseudonyms import pseudonymize
from entitywatch.operators.vocabulary import email_repairs
from entitywatch.plans.storage import TableStore
from entitywatch.session import run_dir
from entitywatch.sources.pages import land_snapshot, read_landed_snapshot
from entitywatch.sources.tables import SNAPSHOT_ID, attribute_columns


def golden_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best record for each group of duplicates in the latest snapshot, and for every other entity."""
    raw = raw_entities(spark, tables_dir)
    latest = rows_of_snapshot(raw, latest_snapshot_id(raw))
    return golden.golden_entities(prepare_entities(latest), duplicate_clusters(latest))


def source_record_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source record ever seen in a code, with the golden record that stands for it today."""
    raw = raw_entities(spark, tables_dir)
    latest = rows_of_snapshot(raw, latest_snapshot_id(raw))
    return source_records(raw, latest.select("id").distinct(), duplicate_clusters(latest))


def pseudonymize_snapshots(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """All landed snapshots with tokens in place of ids, names, properties and local ids.

    Quality metrics and duplicate clusters are those of the original. The same
    secret gives the same tokens; without one, each call draws a new one, which
    nobody can repeat.
    """
    raw = raw_entities(spark, tables_dir)
    return pseudonymize(raw, secret or secrets.token_bytes(32), ["id", *attribute_columns(raw)])


def purge_deleted_entities(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write the archive of landed snapshots anew without deleted entities; those that were only merged stay.

    The archive is staged and swapped in as a whole, so a failure leaves the
    old one. The table that is read stays as it is; its owner retires it.
    """
    raw = raw_entities(spark, tables_dir)
    latest = rows_of_snapshot(raw, latest_snapshot_id(raw)).select("id").distinct()
    kept = raw.join(deleted_ids(raw, latest), "id", "left_anti").select(*raw.columns)
    store = TableStore(spark, archive_dir or run_dir(spark, "archive"))
    store.replace_with("entities", lambda path: kept.write.partitionBy(SNAPSHOT_ID).parquet(path))
    archive = spark.read.schema(raw.schema).parquet(store.path("entities"))
    return archive.select(*raw.columns)


def remediate_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int = 2, landing_dir: str | None = None) -> DataFrame:
    """Clean one snapshot up in steps and measure each: ``stage`` and metric rows.

    Contacts get the core properties, invalid emails a tag, duplicates are
    merged, and emails repaired. The result of every step lands as a snapshot
    of its own, numbered after the existing ones, and the next step starts
    from it.
    """
    landing = landing_dir or run_dir(spark, "remediation")
    raw = raw_entities(spark, tables_dir)
    chosen, number = rows_of_snapshot(raw, snapshot_id), latest_snapshot_id(raw) or 0
    repairs = email_repairs(chosen).where(F.col("repaired").isNotNull()).select("email", "repaired")
    steps = {
        "loaded": lambda rows: rows,
        "mapped": remediation.with_core_properties,
        "tagged": remediation.with_invalid_email_tag,
        "merged": lambda rows: golden.golden_entities(rows, duplicate_clusters(chosen)).drop("members"),
        "fixed": lambda rows: remediation.with_repaired_emails(rows, repairs),
    }
    rows, measured = prepare_entities(chosen), None
    for place, (stage, step) in enumerate(steps.items(), number + 1):
        land_snapshot(spark, remediation.as_landed(step(rows), place), landing, place, source=f"remediation: {stage}")
        rows = prepare_entities(read_landed_snapshot(spark, landing, place))
        found = metrics.snapshot_metrics(rows).select(F.lit(stage).alias("stage"), *metrics.METRIC_ROW_COLUMNS)
        measured = found if measured is None else measured.unionByName(found)
    return measured
