"""Warehouse table storage: staged replacement, dimension merge, fact upsert, CSV export.

Each table is a Parquet folder under the warehouse root. A table is never
rewritten in place: the new version is written to a staging folder first and
swapped in by rename only after the write succeeded, so a failed job leaves
the previous version readable. Between the two renames of a swap, and after a
job that stopped there, readers use the version that was moved aside; they
never move anything themselves. A replaced version that this store wrote
itself earlier in the same run is deleted after the swap; any other replaced
version (from an earlier run, or written by another tool) is moved aside
under ``_replaced/`` and kept, its retention left to the operator. One writer
per warehouse is assumed. Renames are atomic on HDFS
and local file systems, not on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    """Parquet tables under one root folder, replaced through staged writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        """Where the table's current version lies: at its place, or aside while a swap is under way."""
        if self._fs.exists(self._Path(self.path(name))):
            return self.path(name)
        aside = self._fs.globStatus(self._Path(f"{self.root}/_replaced/{name.replace('/', '_')}-*")) or []
        if self._fs.exists(self._Path(self.path(name))):  # the swap ended meanwhile
            return self.path(name)
        versions = sorted((v.getModificationTime(), v.getPath().toString()) for v in aside)
        return versions[-1][1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to the table. A version that a stopped swap left aside is put back first, as only writers may."""
        current = self.current_path(name)
        if current not in (None, self.path(name)) and not self._fs.rename(self._Path(current), self._Path(self.path(name))):
            raise OSError(f"could not put {self.path(name)} back")
        rows.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The stored table, or None when it does not exist yet."""
        current = self.current_path(name)
        if current is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(current)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        stored = self.read(name, schema)
        return stored if stored is not None else self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the new version of table ``name`` (Snappy Parquet), staged then swapped."""
        self.replace_with(
            name, lambda path: df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
        )

    def replace_with(self, name: str, write: Callable[[str], None]) -> None:
        """Run ``write(staging_path)``, then swap the staged folder in as ``name``.

        The current version is moved aside first and moved back if the swap
        fails, so readers always find a complete version.
        """
        run = uuid.uuid4().hex[:12]
        flat = name.replace("/", "_")
        staging = f"{self.root}/_staging/{flat}-{run}"
        write(staging)
        target = self._Path(self.path(name))
        self._fs.mkdirs(target.getParent())
        aside = None
        if self._fs.exists(target):
            self._fs.mkdirs(self._Path(f"{self.root}/_replaced"))
            aside = self._Path(f"{self.root}/_replaced/{flat}-{run}")
            if not self._fs.rename(target, aside):
                raise OSError(f"could not move {self.path(name)} aside")
        if not self._fs.rename(self._Path(staging), target):
            if aside is not None:
                self._fs.rename(aside, target)
            raise OSError(f"could not swap in the new version of {name}")
        if aside is not None and name in self._written:
            self._fs.delete(aside, True)
        self._written.add(name)

    def merge_dimension(self, name: str, new_rows: DataFrame, schema: T.StructType) -> None:
        """UNION DISTINCT of stored and new rows on all columns; creates the table if absent.

        The distinct new rows are computed once and kept while the merge
        lasts. If it changes nothing (no new row, no stored row repeated), the
        table is left as it is. NULL compares equal to NULL.
        """
        columns = [f.name for f in schema.fields]
        new_rows = new_rows.select(*[F.col(c).cast(schema[c].dataType) for c in columns])
        stored = self.read(name, schema)
        if stored is None:
            self.replace(name, new_rows.distinct())
            return
        members = new_rows.distinct().persist()
        try:
            tagged = stored.withColumn("__stored", F.lit(1)).unionByName(members.withColumn("__stored", F.lit(0)))
            grouped = tagged.groupBy(*columns).agg(F.sum("__stored").alias("__copies"))
            if not grouped.where(F.col("__copies") != 1).isEmpty():
                self.replace(name, grouped.select(*columns))
        finally:
            members.unpersist()

    def upsert(self, name: str, new_rows: DataFrame, schema: T.StructType, key: str = "Key") -> None:
        """New rows replace stored rows with the same key; other stored rows stay.

        Stored rows that repeat a key collapse to one (the greatest row, so
        the choice is deterministic). ``new_rows`` must hold each key once.
        The whole table is rewritten: meant for metric rows, whose number
        depends on dates, types and properties, not on how many entities
        were measured.
        """
        columns = [f.name for f in schema.fields]
        new_rows = new_rows.select(*[F.col(c).cast(schema[c].dataType) for c in columns])
        stored = self.read(name, schema)
        if stored is None:
            self.replace(name, new_rows)
            return
        self.replace(name, upsert_rows(stored, new_rows, key))


def keep_last_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, ties broken by the other columns.

    An aggregate, not a window: it is combined map-side, so a key that holds a
    large share of the rows does not land whole in one task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__best")
    return df.groupBy(key).agg(best).select(key, "__best.*").select(*df.columns)


def collapse_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the greatest row, comparing the remaining columns in order."""
    others = [c for c in df.columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in others])).alias("__best")
    return df.groupBy(key).agg(best).select(key, "__best.*").select(*df.columns)


def upsert_rows(stored: DataFrame, new_rows: DataFrame, key: str = "Key") -> DataFrame:
    """New rows plus stored rows whose key is not among them, stored repeats collapsed.

    One aggregate over both, in which a new row is greater than any stored
    one, so ``new_rows`` is computed once.
    """
    ranked = stored.select(key, F.lit(0).alias("__new"), *[c for c in new_rows.columns if c != key]).unionByName(
        new_rows.withColumn("__new", F.lit(1))
    )
    return collapse_repeats(ranked, key).select(*new_rows.columns)


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and other nested values become JSON text; the CSV writer takes only flat columns."""
    flat = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            flat.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            flat.append(F.col(f"`{field.name}`"))
    return df.select(*flat)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header line; NULL and '' are both written as nothing."""
    (
        csv_ready(df)
        .write.mode("errorifexists")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
