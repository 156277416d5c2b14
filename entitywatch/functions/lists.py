"""List text and entity codes.

Snapshots store ``codes`` and ``tags`` as list text such as
``['T:VIP', 'T:NOT:Checked']``. Parsing is deliberately simple and lossy, to
give the same items as the established cleaning step: strip brackets from
both ends, delete every single quote, split on comma-space. So ``[]`` gives
one empty item, and a tag holding a comma-space splits in two.

A code reads ``<type>#<origin>:<local id>``; the origin is the source system.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE_WITH_ORIGIN = r"^[^#]*#([^:]*):"


def parse_list_text(text: Column) -> Column:
    """Parse list text into ``array<string>``; NULL is read as ``[]``."""
    stripped = F.btrim(F.coalesce(text, F.lit("[]")), F.lit("[]"))
    return F.split(F.translate(stripped, "'", ""), ", ", -1)


def format_list_text(items: Column) -> Column:
    """Write a native array as list text: ``['a', 'b']``; ``[]`` when empty; NULL stays NULL."""
    quoted = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.when(items.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    )


def code_origin(code: Column) -> Column:
    """Source system of a code: the text between the first '#' and the next ':'.

    NULL when the code lacks either mark.
    """
    return F.when(code.rlike(_CODE_WITH_ORIGIN), F.regexp_extract(code, _CODE_WITH_ORIGIN, 1))


def code_local_id(code: Column) -> Column:
    """All text after the ':' that ends the origin; '' when the code has no origin."""
    return F.regexp_extract(code, r"(?s)^[^#]*#[^:]*:(.*)$", 1)
