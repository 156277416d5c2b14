"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of ``window`` consecutive words (an
item with fewer words is one window). A window can only occur where all of
its word shingles occur, so one necessary shingle is enough to find it: the
one that is rarest over all documents. Documents are joined on that shingle
alone; the offset of the shingle gives the only possible start, which must
fit in the document, and the words there are then compared one by one.

Everything runs as DataFrame expressions. The scan, the split into words, the
shingles and the lookup are one stage without a shuffle; only hits and one
small row per document are shuffled.

NULL and empty texts have no words and are never hit. NULL item ids are
ignored. Rows that repeat both id and text give one result row.

An empty table gives no rows. Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of the longest shingle.
SHINGLE = 3
#: Windows looked up in one pass over the documents; more take further passes.
WINDOWS_PER_PASS = 200_000


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _shingle(tokens: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(tokens, at + i) for i in range(size)])


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows with the items that hold them: ``words, items``."""
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("all")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        items.where(F.size("all") > 0)
        .select("item", "all", F.explode(starts).alias("start"))
        .groupBy(F.slice("all", F.col("start"), F.lit(window)).alias("words"))
        .agg(F.collect_set("item").alias("items"))
    )


def _document_shingles(docs: DataFrame, sizes: list[int], first: int) -> DataFrame:
    """Every shingle of every document with its place; place ``first`` = -1 adds one row per document."""
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("tokens"))
    kinds = len(sizes)
    places = tokens.select(
        "*",
        F.size("tokens").alias("n_words"),
        F.explode(F.sequence(F.lit(first), F.greatest(F.size("tokens") * kinds - 1, F.lit(first)))).alias("place"),
    )
    at = F.floor(F.col("place") / kinds).cast("int")
    key = _shingle("tokens", at, sizes[-1])
    for i, size in enumerate(sizes[:-1]):
        key = F.when(F.col("place") % kinds == i, _shingle("tokens", at, size)).otherwise(key)
    return places.withColumn("at", at).withColumn("shingle", F.when(F.col("place") < 0, F.lit(0)).otherwise(key))


def _passes(table: DataFrame, key: str, rows: int, limit: int) -> list[DataFrame]:
    """``table`` in parts of about ``limit`` rows at most, each small enough to broadcast."""
    parts = -(-rows // limit) or 1
    return [table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i) if parts > 1 else table for i in range(parts)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rarest_shingles(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, list[int]]:
    """Windows with their necessary shingle: ``words, items, shingle, offset``; and the shingle sizes in use.

    Shingles are counted over all documents. A window with a shingle that no
    document holds cannot occur and is left out.
    """
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct().orderBy("n").collect()]
    if not sizes:
        return windows.select("*", F.lit(0).cast("bigint").alias("shingle"), F.lit(0).alias("offset")), [SHINGLE]
    size = F.least(F.size("words"), F.lit(SHINGLE))
    spread = windows.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("offset"))
    key = _shingle("words", F.col("offset"), sizes[-1])
    for n in sizes[:-1]:
        key = F.when(size == n, _shingle("words", F.col("offset"), n)).otherwise(key)
    spread = spread.withColumn("shingle", key)
    wanted = spread.select("shingle").distinct()
    found = [
        _document_shingles(docs, sizes, 0).join(F.broadcast(part), "shingle")
        for part in _passes(wanted, "shingle", wanted.count(), WINDOWS_PER_PASS * 8)
    ]
    counts = _union(found).groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    ranked = spread.join(counts, "shingle", "left").groupBy("words").agg(
        F.first("items").alias("items"),
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "shingle")).alias("rarest"),
    )
    return ranked.where("rarest.uses > 0").select("words", "items", "rarest.shingle", "rarest.offset"), sizes


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, the words and items of benchmark passages it holds.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Returns
    ``doc_id, n_words, n_hit`` (words inside any occurrence of a window),
    ``items`` (ids as sorted strings).
    """
    shared_dir(docs.sparkSession)
    windows, sizes = rarest_shingles(docs, benchmark_windows(benchmark, window).checkpoint())
    windows = windows.checkpoint()
    n_windows = windows.count()
    header = docs.sparkSession.createDataFrame([(0,)], "shingle bigint")
    hits = []
    for number, part in enumerate(_passes(windows, "words", n_windows, WINDOWS_PER_PASS)):
        first = 0 if number else -1
        looked_up = part if number else part.unionByName(header, allowMissingColumns=True)
        start, length = F.col("at") - F.col("offset"), F.size("words")
        is_hit = (
            (F.col("place") >= 0)
            & (start >= 0)
            & (start + length <= F.col("n_words"))
            & (F.slice("tokens", F.greatest(start, F.lit(0)) + 1, F.greatest(length, F.lit(0))) == F.col("words"))
        )
        is_header = (F.col("place") < 0) & F.col("words").isNull()
        hits.append(
            _document_shingles(docs, sizes, first)
            .join(F.broadcast(looked_up), "shingle")
            .where(is_hit | is_header)
            .select(
                "doc_id", "text_hash", "n_words", "items",
                F.when(F.col("place") >= 0, F.struct(start.alias("start"), (start + length).alias("end"))).alias("span"),
            )
        )
    per_doc = _union(hits).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["words"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("words"),
        ),
        lambda done: done["words"],
    )
    return per_doc.select("doc_id", "n_words", covered.alias("n_hit"), "items")
