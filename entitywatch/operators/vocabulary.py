"""Properties that hold the same information, and malformed emails with their likely repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitywatch.operators.metrics import property_values
from entitywatch.sources.tables import SNAPSHOT_ID


def mapping_candidates(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ordered pairs of properties with values in common, per snapshot.

    ``distinct_values`` of ``property``, ``shared_values`` of them that
    ``target`` has on any row, ``containment`` (their ratio), ``both_rows``
    where both have a value and ``equal_rows`` where it is the same. NULL and
    '' are no values. Pairs are made within one row or for one value, so there
    are never more than properties squared for each.
    """
    held = property_values(raw, columns).where(F.col("value") != "")
    values = held.groupBy(SNAPSHOT_ID, "value").agg(F.collect_set("Property_Key").alias("properties"))
    sizes = values.select(SNAPSHOT_ID, F.explode("properties").alias("property")).groupBy(SNAPSHOT_ID, "property").agg(F.count(F.lit(1)).alias("distinct_values"))
    shared = values.where(F.size("properties") > 1).select(SNAPSHOT_ID, "properties", F.explode("properties").alias("property"))
    shared = shared.select(SNAPSHOT_ID, "property", F.explode("properties").alias("target")).where("property <> target")
    shared = shared.groupBy(SNAPSHOT_ID, "property", "target").agg(F.count(F.lit(1)).alias("shared_values"))

    fields = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])
    rows = raw.select(SNAPSHOT_ID, F.filter(fields, lambda f: f["value"] != "").alias("held"))
    pairs = rows.select(SNAPSHOT_ID, "held", F.explode("held").alias("a")).select(SNAPSHOT_ID, "a", F.explode("held").alias("b")).where("a.name <> b.name")
    together = pairs.groupBy(SNAPSHOT_ID, F.col("a.name").alias("property"), F.col("b.name").alias("target")).agg(
        F.count(F.lit(1)).alias("both_rows"), F.count_if(F.col("a.value") == F.col("b.value")).alias("equal_rows")
    )
    found = shared.join(sizes, [SNAPSHOT_ID, "property"]).join(together, [SNAPSHOT_ID, "property", "target"], "left")
    return found.select(
        SNAPSHOT_ID,
        "property",
        "target",
        "distinct_values",
        "shared_values",
        (F.col("shared_values") / F.col("distinct_values")).alias("containment"),
        F.coalesce("both_rows", F.lit(0)).alias("both_rows"),
        F.coalesce("equal_rows", F.lit(0)).alias("equal_rows"),
    )


def email_repairs(raw: DataFrame) -> DataFrame:
    """Every ``user_email`` without an '@' per snapshot: ``email, ids`` that hold it, and ``repaired``.

    A repair puts an '@' in place of one '.' or one ' at ' if a domain follows
    that a sound address of the same snapshot has. It is NULL unless exactly
    one place will do.
    """
    emails = raw.select(SNAPSHOT_ID, "id", F.col("user_email").alias("email")).where(F.col("email") != "")
    is_sound = F.contains("email", F.lit("@"))
    domains = emails.where(is_sound).select(SNAPSHOT_ID, F.lower(F.substring_index("email", "@", -1)).alias("domain")).where("domain <> ''").distinct()
    broken = emails.where(~is_sound).groupBy(SNAPSHOT_ID, "email").agg(F.count_distinct("id").alias("ids"))

    email = F.col("email")

    def ending(at, size: int):
        """What is left when the '@' takes the place of ``size`` characters."""
        after = F.substring(email, at + size, F.length(email))
        return F.struct(F.lower(after).alias("domain"), F.concat(F.substring(email, F.lit(1), at - 1), F.lit("@"), after).alias("repaired"))

    places = F.sequence(F.lit(2), F.greatest(F.length(email), F.lit(2)))
    dots = F.transform(F.filter(places, lambda i: F.substring(email, i, F.lit(1)) == "."), lambda i: ending(i, 1))
    words = F.transform(F.filter(places, lambda i: F.lower(F.substring(email, i, F.lit(4))) == " at "), lambda i: ending(i, 4))
    tried = broken.select(SNAPSHOT_ID, "email", F.explode(F.concat(dots, words)).alias("try"))
    tried = tried.select(SNAPSHOT_ID, "email", "try.domain", "try.repaired").join(domains, [SNAPSHOT_ID, "domain"])
    only = tried.groupBy(SNAPSHOT_ID, "email").agg(F.count(F.lit(1)).alias("n"), F.min("repaired").alias("repaired")).where("n = 1").drop("n")
    return broken.join(only, [SNAPSHOT_ID, "email"], "left").select(SNAPSHOT_ID, "email", "ids", "repaired")
