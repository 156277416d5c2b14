"""Replace personal data by keyed tokens, so that equal values stay equal.

A token is an HMAC-SHA-256 of the column's name and the value, computed with
built-in functions. Without the secret it can neither be turned back nor be
computed from a guessed value. Names of columns are part of it, so tokens of
different columns cannot be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitywatch.functions.lists import format_list_text, parse_list_text

#: Bytes that SHA-256 takes at a time, to which HMAC pads its key.
_BLOCK = 64
#: A code up to its local id: type, '#', origin, ':'.
_CODE = r"(?s)^([^#]*#[^:]*:)(.*)$"


def keyed_token(value: Column, secret: bytes, purpose: str) -> Column:
    """HMAC-SHA-256 of ``purpose`` and the value, as 64 hex digits; NULL stays NULL."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(bytearray(purpose.encode() + b"\0")), F.encode(value, "UTF-8"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)


def token_or_blank(value: Column, secret: bytes, purpose: str) -> Column:
    return F.when(value == "", value).otherwise(keyed_token(value, secret, purpose))


def pseudonymize(raw: DataFrame, secret: bytes, columns: Sequence[str]) -> DataFrame:
    """Raw snapshot rows with tokens in ``columns`` and for the local ids in ``codes``; NULL and '' stay.

    Types and origins of codes stay readable; a code without both becomes one
    token as a whole.
    """
    if not secret:
        raise ValueError("a secret is needed, or tokens could be computed by anyone")

    def code_token(code: Column) -> Column:
        local = F.concat(F.regexp_extract(code, _CODE, 1), keyed_token(F.regexp_extract(code, _CODE, 2), secret, "codes"))
        return F.when(code.rlike(_CODE), local).otherwise(token_or_blank(code, secret, "codes"))

    codes = F.when(F.col("codes") == "[]", F.col("codes")).when(
        F.col("codes").isNotNull(), format_list_text(F.transform(parse_list_text(F.col("codes")), code_token))
    )
    return raw.withColumns({c: token_or_blank(F.col(c), secret, c) for c in columns} | {"codes": codes}).select(*raw.columns)
