"""Readable labels for dimension keys, and the metric row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_type_label(key: Column) -> Column:
    """``/Organization/Unit`` becomes ``Organization Unit``: '/' to space, then strip white space."""
    return F.regexp_replace(F.translate(key, "/", " "), r"(?U)^\s+|\s+$", "")


def tag_label(key: Column) -> Column:
    """Delete every ``T:``, not only a prefix: ``T:NOT:Checked`` becomes ``NOChecked``."""
    return F.regexp_replace(key, "T:", "")


def title_case(text: Column) -> Column:
    """Title case as Python's ``str.title``: each run of letters starts upper case, the rest lower.

    Digits, '_' and other non-letters end a run, so ``null_rate p95x`` gives
    ``Null_Rate P95X``. A first letter whose upper case is several letters
    keeps only the first of them upper case (``ß`` gives ``Ss``).
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)

    def first_upper(run):
        upper = F.upper(F.substring(run, 1, 1))
        return F.concat(F.substring(upper, 1, 1), F.lower(F.substring(upper, 2, 1 << 30)))

    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(first_upper(run), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.array_join(cased, "")


def metric_label(key: Column) -> Column:
    """``entities.count`` becomes ``Entities Count``: '.' to space, then title case."""
    return title_case(F.translate(key, ".", " "))


def property_label(key: Column) -> Column:
    """``user_firstName`` becomes ``user firstName``: '_' to space, case kept."""
    return F.translate(key, "_", " ")


def metric_row_key(*parts: Column) -> Column:
    """Key of a metric row: the first 16 hex digits of SHA-256 over the parts joined by '|'.

    NULL parts are written as ''. The parts are Date_Key, EntityType_Key,
    Property_Key, Tag_Key and Metric_Key, in that order; the value is not
    part of the key.
    """
    joined = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.substring(F.sha2(joined, 256), 1, 16)
