"""The seven-table quality warehouse: rebuild, fold in one snapshot, replay a series.

Tables (Parquet folders under the warehouse root):

- ``Fact_Entities``: cleaned rows of the latest applied snapshot with rows.
- ``Bridge_Entities_Tags``: its (entity, tag) pairs, non-empty tags only.
- ``Dim_EntityType``, ``Dim_Tag``: every type and tag ever seen, with labels.
- ``Dim_Date``: the calendar around ``as_of``.
- ``Dim_Metric``: every metric key of the history, with labels.
- ``Fact_DataQuality``: the keyed metric history, upserted by ``Key``.

Because every metric row is keyed by its snapshot's date, one snapshot never
replaces another's rows, so a full rebuild computes the end state directly:
one grouped pass over all snapshots instead of a loop, and the number of
jobs does not grow with the number of snapshots. Folding snapshots in one by
one (``apply_snapshot``, ``replay``) gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitywatch.functions.labels import entity_type_label, metric_row_key
from entitywatch.operators import metrics
from entitywatch.operators.cleaning import Transform, latest_snapshot_id, prepare_entities, rows_of_snapshot
from entitywatch.plans import star
from entitywatch.plans.snapshots import snapshot_dates
from entitywatch.plans.storage import TableStore, keep_last_per_key, write_csv
from entitywatch.sources.tables import (
    METRIC_DIM_SCHEMA,
    QUALITY_SCHEMA,
    SNAPSHOT_ID,
    TAG_DIM_SCHEMA,
    TYPE_DIM_SCHEMA,
)

FACT_ENTITIES = "Fact_Entities"
BRIDGE = "Bridge_Entities_Tags"
DIM_ENTITY_TYPE = "Dim_EntityType"
DIM_TAG = "Dim_Tag"
DIM_DATE = "Dim_Date"
DIM_METRIC = "Dim_Metric"
FACT_QUALITY = "Fact_DataQuality"
DIM_PROPERTY = "Dim_Property"
APPLIED = "_Applied_Snapshots"

WAREHOUSE_TABLES = [FACT_ENTITIES, BRIDGE, DIM_ENTITY_TYPE, DIM_TAG, DIM_DATE, DIM_METRIC, FACT_QUALITY]

APPLIED_SCHEMA = T.StructType(
    [T.StructField(SNAPSHOT_ID, T.LongType()), T.StructField("has_rows", T.BooleanType())]
)


class Warehouse:
    """A quality warehouse stored under ``root``.

    ``transforms`` are extra cleaning steps applied to entities before
    anything is written or measured; ``extra_metrics`` are metric functions
    whose rows join the history (and whose keys join ``Dim_Metric``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: str = "2025-01-24",
        transforms: Sequence[Transform] = (),
        extra_metrics: Sequence[metrics.MetricFunction] = (),
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.as_of = str(as_of)
        self.transforms = list(transforms)
        self.extra_metrics = list(extra_metrics)
        self._calendar_merged = False

    # -- reading ---------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        schemas = {
            FACT_QUALITY: QUALITY_SCHEMA,
            DIM_ENTITY_TYPE: TYPE_DIM_SCHEMA,
            DIM_TAG: TAG_DIM_SCHEMA,
            DIM_METRIC: METRIC_DIM_SCHEMA,
            DIM_DATE: star.DATE_DIM_SCHEMA,
            BRIDGE: star.BRIDGE_SCHEMA,
            DIM_PROPERTY: star.PROPERTY_DIM_SCHEMA,
            APPLIED: APPLIED_SCHEMA,
        }
        if name in schemas:
            return self.store.read_or_empty(name, schemas[name])
        stored = self.store.read(name)
        if stored is None:
            raise FileNotFoundError(f"warehouse table {name} does not exist yet")
        return stored

    def history(self) -> DataFrame:
        return self.table(FACT_QUALITY)

    # -- stored state ------------------------------------------------------

    def seed(
        self,
        history: DataFrame | None = None,
        type_dim: DataFrame | None = None,
        tag_dim: DataFrame | None = None,
        metric_dim: DataFrame | None = None,
    ) -> None:
        """Start from state that earlier runs left behind (stored as given, repeats included).

        The history is written last: a warehouse that has one is fully seeded.
        """
        for name, rows, schema in [
            (DIM_ENTITY_TYPE, type_dim, TYPE_DIM_SCHEMA),
            (DIM_TAG, tag_dim, TAG_DIM_SCHEMA),
            (DIM_METRIC, metric_dim, METRIC_DIM_SCHEMA),
            (FACT_QUALITY, history, QUALITY_SCHEMA),
        ]:
            if rows is not None:
                self.store.replace(name, rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))

    # -- building blocks -------------------------------------------------

    def _metric_rows(self, entities: DataFrame, dates: DataFrame) -> DataFrame:
        return keyed_metric_rows(entities, dates, self.extra_metrics)

    def _replace_current(self, entities_of_snapshot: DataFrame) -> None:
        fact = star.fact_entities(entities_of_snapshot)
        self.store.replace(FACT_ENTITIES, fact)
        written = self.store.read(FACT_ENTITIES)
        self.store.replace(BRIDGE, star.bridge_entities_tags(written))

    def _refresh_metric_dim(self, replace: bool = False) -> None:
        rows = star.metric_rows(self.history())
        if replace:
            self.store.replace(DIM_METRIC, rows)
        else:
            self.store.merge_dimension(DIM_METRIC, rows, METRIC_DIM_SCHEMA)

    def _merge_calendar(self) -> None:
        """Add the calendar around ``as_of``, once for all snapshots that this warehouse applies."""
        if not self._calendar_merged:
            self.store.merge_dimension(DIM_DATE, star.dim_date(self.spark, self.as_of), star.DATE_DIM_SCHEMA)
            self._calendar_merged = True

    def _log_applied(self, snapshot_id: int, has_rows: bool) -> None:
        """Append to the log; a snapshot applied twice is listed twice."""
        logged = self.spark.range(1, numPartitions=1).select(
            F.lit(snapshot_id).cast("bigint").alias(SNAPSHOT_ID), F.lit(has_rows).alias("has_rows")
        )
        self.store.append(APPLIED, logged)

    # -- whole-warehouse jobs ---------------------------------------------

    def rebuild(self, raw: DataFrame, markers: DataFrame, export: bool = True) -> DataFrame:
        """Build the seven tables from scratch from every snapshot; returns the metric history.

        No stored state is read; only this warehouse's own tables are replaced,
        as concurrent Spark jobs; the applied-snapshot log is written last.
        """
        entities = prepare_entities(raw, self.transforms)
        dates = snapshot_dates(markers)
        latest = latest_snapshot_id(entities)

        def current() -> None:
            if latest is not None:
                self._replace_current(rows_of_snapshot(entities, latest))
            else:
                self.store.replace(FACT_ENTITIES, star.fact_entities(entities))
                self.store.replace(BRIDGE, star.bridge_entities_tags(star.fact_entities(entities)))

        def history() -> None:
            self.store.replace(FACT_QUALITY, self._metric_rows(entities, dates))
            self._refresh_metric_dim(replace=True)

        run_concurrently(
            [
                history,
                current,
                lambda: self.store.replace(DIM_ENTITY_TYPE, star.entity_type_rows(entities)),
                lambda: self.store.replace(DIM_TAG, star.tag_rows(entities)),
                lambda: self.store.replace(DIM_DATE, star.dim_date(self.spark, self.as_of)),
            ]
        )
        applied = dates.select(SNAPSHOT_ID).join(
            entities.select(SNAPSHOT_ID).distinct().withColumn("has_rows", F.lit(True)), SNAPSHOT_ID, "left"
        )
        self.store.replace(APPLIED, applied.select(SNAPSHOT_ID, F.coalesce("has_rows", F.lit(False)).alias("has_rows")))
        if export:
            self.export_csv()
        return self.history()

    def apply_snapshot(self, raw: DataFrame, markers: DataFrame, snapshot_id: int, export: bool = True) -> DataFrame:
        """Fold one snapshot into the warehouse; returns the new metric history.

        Current state (entity fact and bridge) is replaced only when the
        snapshot has rows and no greater snapshot was applied before, so a
        late snapshot updates history and dimensions only. Applying the same
        snapshot twice gives the same warehouse. The tables do not depend on
        each other, so their writes run as concurrent Spark jobs; the
        snapshot is logged as applied only after all of them succeeded.
        """
        entities = prepare_entities(raw.where(F.col(SNAPSHOT_ID) == F.lit(snapshot_id)), self.transforms)
        has_rows = bool(entities.select(SNAPSHOT_ID).limit(1).count())
        newest = (
            self.table(APPLIED).where(F.col("has_rows")).agg(F.max(SNAPSHOT_ID)).first()[0]
        )
        dates = snapshot_dates(markers.where(F.col(SNAPSHOT_ID) == F.lit(snapshot_id)))

        def history() -> None:
            self.store.upsert(FACT_QUALITY, self._metric_rows(entities, dates), QUALITY_SCHEMA)
            self._refresh_metric_dim()

        steps = [history, self._merge_calendar]
        if has_rows and (newest is None or snapshot_id >= newest):
            steps.append(lambda: self._replace_current(entities))
        if has_rows:
            steps.append(lambda: self.store.merge_dimension(DIM_ENTITY_TYPE, star.entity_type_rows(entities), TYPE_DIM_SCHEMA))
            steps.append(lambda: self.store.merge_dimension(DIM_TAG, star.tag_rows(entities), TAG_DIM_SCHEMA))
        run_concurrently(steps)
        self._log_applied(snapshot_id, has_rows)
        if export:
            self.export_csv()
        return self.history()

    def replay(self, raw: DataFrame, markers: DataFrame, export: bool = True) -> DataFrame:
        """Apply every snapshot of the markers in numeric order, writing all tables after each."""
        ids = [r[0] for r in markers.select(SNAPSHOT_ID).distinct().orderBy(SNAPSHOT_ID).collect()]
        for snapshot_id in ids:  # in order, as each builds on the tables of the one before
            self.apply_snapshot(raw, markers, snapshot_id, export=False)
        if export:
            self.export_csv()
        return self.history()

    def fold_series(self, raw: DataFrame, markers: DataFrame) -> DataFrame:
        """Fold in every snapshot of the markers in one grouped pass; the tables end as after ``replay``."""
        dates = snapshot_dates(markers)
        entities = prepare_entities(raw, self.transforms).join(dates.select(SNAPSHOT_ID), SNAPSHOT_ID, "left_semi")
        latest = latest_snapshot_id(entities)

        def history() -> None:
            self.store.upsert(FACT_QUALITY, self._metric_rows(entities, dates), QUALITY_SCHEMA)
            self._refresh_metric_dim()

        steps = [
            history,
            self._merge_calendar,
            lambda: self.store.merge_dimension(DIM_ENTITY_TYPE, star.entity_type_rows(entities), TYPE_DIM_SCHEMA),
            lambda: self.store.merge_dimension(DIM_TAG, star.tag_rows(entities), TAG_DIM_SCHEMA),
        ]
        if latest is not None:
            steps.append(lambda: self._replace_current(rows_of_snapshot(entities, latest)))
        run_concurrently(steps)
        with_rows = entities.select(SNAPSHOT_ID).distinct().withColumn("has_rows", F.lit(True))
        applied = dates.select(SNAPSHOT_ID).join(with_rows, SNAPSHOT_ID, "left")
        self.store.append(APPLIED, applied.select(SNAPSHOT_ID, F.coalesce("has_rows", F.lit(False)).alias("has_rows")))
        return self.history()

    def withdraw(self, raw: DataFrame, markers: DataFrame, snapshot_id: int) -> DataFrame:
        """Take one snapshot back out; returns the metric history without its date.

        If the current state is that of this snapshot, it becomes that of the
        greatest other one with rows. Dimensions keep their members, and the
        landed rows stay, so the snapshot can be applied again. The log of
        applied snapshots changes last: a run that stops before can be
        repeated, and withdrawing twice changes nothing more.
        """
        applied = self.table(APPLIED)
        if applied.where("has_rows").agg(F.max(SNAPSHOT_ID)).first()[0] == snapshot_id:
            others = prepare_entities(raw.where(F.col(SNAPSHOT_ID) != snapshot_id), self.transforms)
            self._replace_current(rows_of_snapshot(others, latest_snapshot_id(others)))
        dates = snapshot_dates(markers.where(F.col(SNAPSHOT_ID) == snapshot_id)).select("Date_Key")
        self.store.replace(FACT_QUALITY, self.history().join(dates, "Date_Key", "left_anti").select(*QUALITY_SCHEMA.names))
        self.store.replace(APPLIED, applied.where(F.col(SNAPSHOT_ID) != snapshot_id))
        return self.history()

    def rename_type(self, old: str, new: str) -> DataFrame:
        """Give an entity type a new name in facts and dimension; returns the metric history.

        Metric rows of the old type are keyed anew. Where the new type has a
        row already, counts are added up, and of any other metric the value
        of the new type stays. The type dimension gains the new type and
        keeps the old one.
        """
        is_old = F.col("EntityType_Key") == F.lit(old)
        moved = self.history().select(F.coalesce(is_old, F.lit(False)).alias("moved"), *QUALITY_SCHEMA.names)
        moved = moved.withColumn("EntityType_Key", F.when(F.col("moved"), F.lit(new)).otherwise(F.col("EntityType_Key")))
        moved = moved.withColumn("Key", F.when(F.col("moved"), star_key()).otherwise(F.col("Key")))
        kept = F.min_by(F.struct(*QUALITY_SCHEMA.names), "moved").alias("kept")  # False comes before True
        joined = moved.groupBy("Key").agg(kept, F.sum("Value").alias("total"))
        value = F.when(F.col("kept.Metric_Key") == metrics.COUNT_METRIC, F.col("total")).otherwise(F.col("kept.Value"))
        history = joined.select(*[F.col(f"kept.{c}") for c in QUALITY_SCHEMA.names[:-1]], value.alias("Value"))

        fact = self.table(FACT_ENTITIES)
        renamed = F.when(F.col("entityType") == F.lit(old), F.lit(new)).otherwise(F.col("entityType"))
        member = self.spark.range(1).select(F.lit(new).alias("Key"), entity_type_label(F.lit(new)).alias("EntityType"))
        missing = member.join(self.table(DIM_ENTITY_TYPE), "Key", "left_anti")
        self.store.merge_dimension(DIM_ENTITY_TYPE, missing, TYPE_DIM_SCHEMA)
        self.store.replace(FACT_ENTITIES, fact.withColumn("entityType", renamed))
        self.store.replace(FACT_QUALITY, history)
        return self.history()

    # -- export ------------------------------------------------------------

    def export_csv(self, tables: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
        """Write each table as a CSV folder under ``csv/`` and report ``table, rows, header``.

        Arrays are written as JSON text; NULL and '' are both written as
        nothing. Each folder is written to staging and swapped in.
        """
        frames = {name: self.table(name) for name in tables}
        run_concurrently(
            [
                lambda name=name, df=df: self.store.replace_with(f"csv/{name}", lambda path: write_csv(df, path))
                for name, df in frames.items()
            ]
        )
        report = None
        for name, df in frames.items():
            header = ",".join(df.columns)
            counted = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.col("rows").cast("bigint"), F.lit(header).alias("header")
            )
            report = counted if report is None else report.unionByName(counted)
        return report

    def csv_path(self, name: str) -> str:
        return self.store.path(f"csv/{name}")


def run_concurrently(steps, workers: int = 4) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def keyed_metric_rows(
    entities: DataFrame, dates: DataFrame, extra_metrics: Sequence[metrics.MetricFunction] = ()
) -> DataFrame:
    """Keyed metric rows of every dated snapshot; where two snapshots share a date the later wins."""
    rows = metrics.snapshot_metrics(entities, extra_metrics)
    dated = rows.join(dates.select(SNAPSHOT_ID, "Date_Key"), SNAPSHOT_ID)
    keyed = dated.select(SNAPSHOT_ID, star_key().alias("Key"), *metrics.FACT_COLUMNS[1:])
    return keep_last_per_key(keyed, "Key", SNAPSHOT_ID).select(*metrics.FACT_COLUMNS)


def star_key():
    """The metric row key over the five key columns."""
    return metric_row_key(*[F.col(c) for c in ["Date_Key", "EntityType_Key", "Property_Key", "Tag_Key", "Metric_Key"]])
