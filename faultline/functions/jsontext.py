"""Checks and conversions for JSON text held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single-quoted strings, no NaN or Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


_WS = " \t\r\n"
_CORRUPT = "_corrupt_record"
_STRICT_PROBE = T.StructType([T.StructField(_CORRUPT, T.StringType())])


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete, strict JSON object.

    The JSON parser stops after the first complete value, so ``{"a":1} junk``
    would parse.  Wrapping the text in brackets turns trailing content into a
    syntax error or a second array element, and wrapping it as the value of a
    member turns it into a syntax error or a second member; no trailing content
    closes both.  Neither parse builds the values it skips over.  The first
    and last non-blank characters must be braces, and a strict parse must not
    flag the text as corrupt (single quotes, NaN).
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    as_member = F.concat(F.lit('{"value":'), text, F.lit("}"))
    strict = F.from_json(text, _STRICT_PROBE,
                         {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT})
    return F.coalesce(
        (F.json_array_length(wrapped) == 1)
        & (F.size(F.json_object_keys(as_member)) == 1)
        & F.ltrim(text, F.lit(_WS)).startswith("{")
        & F.rtrim(text, F.lit(_WS)).endswith("}")
        & strict[_CORRUPT].isNull(),
        F.lit(False))


def to_double(text: Column) -> Column:
    """A JSON number or numeric string as a double; anything else is null."""
    return text.try_cast(T.DoubleType())


def to_long(text: Column) -> Column:
    """A JSON integer as a long.  A whole float (``3.0``, ``1.2e12``) or a
    numeric string is accepted; a fractional value is null."""
    as_double = text.try_cast(T.DoubleType())
    truncated = as_double.try_cast(T.LongType())
    return F.coalesce(
        text.try_cast(T.LongType()),
        F.when(truncated.cast(T.DoubleType()) == as_double, truncated),
    )


def convert(text: Column, dtype: T.DataType) -> Column:
    """Convert JSON text to ``dtype`` leniently."""
    if isinstance(dtype, T.LongType):
        return to_long(text)
    if isinstance(dtype, T.DoubleType):
        return to_double(text)
    return text
