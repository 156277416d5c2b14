"""Date cleaning for entity timestamps.

Entity dates arrive as ISO-8601 text with anything from no time part to nine
fractional digits and an optional zone offset. The warehouse keeps them at
day level as ``YYYY-MM-DD`` text. The day is the one written in the text
(the offset is ignored, there is no conversion to UTC), after rounding the
time up to the next microsecond, so ``...T23:59:59.9999999Z`` belongs to the
next day.

Everything is a JVM column expression, so cleaning stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date with optional time, fraction and zone offset.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[Tt ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?)?"
    r"(?:[Zz]|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?$"
)

# A time that rounds up into the next day: the last microsecond of the day
# followed by at least one non-zero digit beyond the sixth.
_ROLLS_INTO_NEXT_DAY = r"^\d{4}-\d{2}-\d{2}[Tt ]23:59:59[.,]999999\d*[1-9]"


def _day_part(text: Column) -> Column:
    return F.try_to_date(F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def is_iso_datetime(text: Column) -> Column:
    """True when the text is an ISO-8601 date with optional time, fraction and offset."""
    return text.rlike(ISO_DATETIME_PATTERN) & _day_part(text).isNotNull()


def clean_date(text: Column, on_invalid: str = "error") -> Column:
    """Reduce ISO-8601 text to its ``YYYY-MM-DD`` day.

    NULL and '' give NULL. Text that is not ISO-8601 raises an error by
    default (``on_invalid='error'``) or gives NULL (``on_invalid='null'``).
    """
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    day = _day_part(text)
    rolled = F.date_add(day, F.when(text.rlike(_ROLLS_INTO_NEXT_DAY), 1).otherwise(0))
    cleaned = F.date_format(rolled, "yyyy-MM-dd")
    blank = text.isNull() | (text == "")
    invalid = (
        F.raise_error(F.concat(F.lit("not an ISO-8601 date: "), text))
        if on_invalid == "error"
        else F.lit(None)
    )
    return F.when(blank, F.lit(None).cast("string")).when(is_iso_datetime(text), cleaned).otherwise(invalid)


def repair_date_order(df, first: str = "createdDate", second: str = "modifiedDate"):
    """Swap two cleaned day columns where the first is later than the second.

    Both new values are computed from the old ones in a single projection. A
    NULL on either side means no swap.
    """
    swap = F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) > F.col(second))
    return df.withColumns(
        {
            first: F.when(swap, F.col(second)).otherwise(F.col(first)),
            second: F.when(swap, F.col(first)).otherwise(F.col(second)),
        }
    )
