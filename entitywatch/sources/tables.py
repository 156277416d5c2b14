"""Readers for the landed inputs and the stored warehouse state.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Tables
with a fixed shape are read with a declared schema, so a file written by
another tool cannot change column types under a job. Entity snapshots keep
their own schema, because the property columns are open-ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight fixed columns at the head of every raw snapshot, in order.
ENTITY_HEAD_COLUMNS = [
    "id",
    "name",
    "entityType",
    "discoveryDate",
    "createdDate",
    "modifiedDate",
    "codes",
    "tags",
]

# Columns that are never profiled as properties. 'id' is listed but has
# been renamed to 'Key' by then, so the key is profiled, as is 'name'.
NOT_PROFILED_COLUMNS = [
    "id",
    "entityType",
    "discoveryDate",
    "createdDate",
    "modifiedDate",
    "tags",
    "codes",
]

SNAPSHOT_ID = "snapshot_id"

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("Key", T.StringType()),
        T.StructField("Date_Key", T.StringType()),
        T.StructField("EntityType_Key", T.StringType()),
        T.StructField("Property_Key", T.StringType()),
        T.StructField("Tag_Key", T.StringType()),
        T.StructField("Metric_Key", T.StringType()),
        T.StructField("Value", T.DoubleType()),
    ]
)

TYPE_DIM_SCHEMA = T.StructType(
    [T.StructField("Key", T.StringType()), T.StructField("EntityType", T.StringType())]
)
TAG_DIM_SCHEMA = T.StructType([T.StructField("Key", T.StringType()), T.StructField("Tag", T.StringType())])
METRIC_DIM_SCHEMA = T.StructType(
    [T.StructField("Key", T.StringType()), T.StructField("Metric", T.StringType())]
)

METRIC_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("metric_key", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("entityType", T.StringType()),
        T.StructField("discoveryDate", T.StringType()),
        T.StructField("createdDate", T.StringType()),
        T.StructField("modifiedDate", T.StringType()),
        T.StructField("codes", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "search",
                        T.StructType(
                            [
                                T.StructField("totalResults", T.LongType()),
                                T.StructField("cursor", T.StringType()),
                                T.StructField("entries", T.ArrayType(ENTRY_SCHEMA)),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_entity_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed snapshot rows: ``snapshot_id`` plus the raw all-text entity columns."""
    return spark.read.parquet(table_path(tables_dir, "entity_snapshots"))


def read_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MARKER_SCHEMA).parquet(table_path(tables_dir, "snapshot_markers"))


def read_quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(QUALITY_SCHEMA).parquet(table_path(tables_dir, "quality_history"))


def read_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TYPE_DIM_SCHEMA).parquet(table_path(tables_dir, "type_dim"))


def read_tag_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TAG_DIM_SCHEMA).parquet(table_path(tables_dir, "tag_dim"))


def read_metric_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(METRIC_CATALOG_SCHEMA).parquet(table_path(tables_dir, "metric_catalog"))


def read_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(tables_dir, "search_pages"))


def property_columns(raw: DataFrame) -> list[str]:
    """The open-ended property columns of a raw snapshot, in case-sensitive name order."""
    fixed = set(ENTITY_HEAD_COLUMNS) | {SNAPSHOT_ID}
    return sorted(c for c in raw.columns if c not in fixed)


def attribute_columns(raw: DataFrame) -> list[str]:
    """``name`` and the property columns: the free-text attributes profiled by value."""
    return ["name"] + property_columns(raw)


def read_snapshot_series(spark: SparkSession, root: str, number_pattern: str = r"(\d+)\.parquet$") -> DataFrame:
    """Every landed snapshot under ``root`` with its ``snapshot_id``, schemas merged.

    Either partition folders ``snapshot_id=N/`` (partition discovery) or flat
    numbered files such as ``7.parquet``, whose number is read from the file
    name. Files that are not Parquet are skipped and do not count as
    snapshots. A property absent from an older snapshot reads as NULL there.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    reader = spark.read.option("mergeSchema", True)
    if any(n.startswith(f"{SNAPSHOT_ID}=") for n in names):
        return reader.parquet(root)
    flat = reader.option("pathGlobFilter", "*.parquet").parquet(root)
    number = F.regexp_extract(F.col("_metadata.file_name"), number_pattern, 1).cast("bigint")
    return flat.select(number.alias(SNAPSHOT_ID), *[F.col(f"`{c}`") for c in flat.columns])
