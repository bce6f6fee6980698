"""Strict text parsers for exports that arrive as text.

Every parser is a Column expression evaluated inside the JVM (regex guard plus
``try_cast``), so parsing stays in whole-stage code generation. The one
exception is :func:`literal_records`, which accepts Python-literal lists that
no JSON reader takes; it runs as an Arrow-batched pandas UDF and is only fed
the cells the strict parser rejected.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import GENRE_LIST, GENRE_RECORD

# Whole-value patterns, shared with the SQL used in tests.
INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Spellings of non-finite doubles, as Spark and Java write them.
SPECIAL_FLOAT_PATTERN = r"^(NaN|-?Infinity)$"

# Grammar of a genre cell the strict parser accepts: a list of records or one
# lone record, where keys are quoted strings and values are quoted strings or
# integers. Anything else (None, True, False, floats, cut-off text, trailing
# junk) yields no records.
_QUOTED = r"""(?:'[^'\\]*'|"[^"\\]*")"""
_VALUE = rf"(?:-?[0-9]+|{_QUOTED})"
_PAIR = rf"{_QUOTED}\s*:\s*{_VALUE}"
_RECORD = rf"\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*)?\s*\}}"
RECORD_LIST_PATTERN = rf"^\s*(?:\[\s*(?:{_RECORD}(?:\s*,\s*{_RECORD})*)?\s*\]|{_RECORD})\s*$"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_whole(c: Column, pattern: str) -> Column:
    """Match the whole value; ``$`` alone would let a final line break pass."""
    return c.rlike(pattern.removesuffix("$") + r"\z")


def parse_integer(c: Column | str, dtype: str = "int") -> Column:
    """An optional minus sign and decimal digits, within range; else null."""
    c = _col(c)
    return F.when(_is_whole(c, INTEGER_PATTERN), c.try_cast(dtype))


def parse_number(c: Column | str, dtype: str = "double", allow_special: bool = False) -> Column:
    """A plain or exponent-notation decimal number; other text is null.

    ``NaN`` and ``Infinity`` are null unless ``allow_special`` is set, for
    columns whose writer spells non-finite doubles that way.
    """
    c = _col(c)
    ok = _is_whole(c, NUMBER_PATTERN)
    if allow_special:
        ok = ok | _is_whole(c, SPECIAL_FLOAT_PATTERN)
    return F.when(ok, c.try_cast(dtype))


def parse_iso_date(c: Column | str) -> Column:
    """A valid calendar date written exactly as YYYY-MM-DD; else null."""
    c = _col(c)
    return F.when(_is_whole(c, ISO_DATE_PATTERN), c.try_cast("date"))


def parse_boolean(c: Column | str) -> Column:
    """``true`` or ``false`` in any letter case; else null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_typed(c: Column | str, dtype: T.DataType, allow_special: bool = False) -> Column:
    """Parse text into a declared type by the strict rules above."""
    if isinstance(dtype, T.StringType):
        return _col(c)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return parse_integer(c, dtype.simpleString())
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return parse_number(c, dtype.simpleString(), allow_special)
    if isinstance(dtype, T.DateType):
        return parse_iso_date(c)
    if isinstance(dtype, T.BooleanType):
        return parse_boolean(c)
    raise TypeError(f"no text parser for {dtype}")


def genre_records(c: Column | str) -> Column:
    """Strictly parse a genre cell into ``array<struct<id:int,name:string>>``.

    Single- or double-quoted strings and integers only; a lone record becomes a
    one-element list. A null, cut-off or junk cell, or one containing None,
    True, False or a backslash escape, gives null (no records). A field of the
    wrong kind is null inside its record.
    """
    c = _col(c)
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    parsed = F.from_json(c, GENRE_LIST, options)
    # Asked for text, the JSON reader also takes a number. Asked for a number, it takes nothing else, which tells them apart.
    numbers = F.from_json(c, "array<struct<name: double>>", options | {"allowNonNumericNumbers": "false"})
    text_only = F.zip_with(parsed, numbers, lambda r, n: F.struct(r["id"].alias("id"), F.when(n["name"].isNull(), r["name"]).alias("name")))
    may_be_number = c.rlike(r"""name['"]\s*:\s*-?[0-9]""")
    return F.when(c.rlike(RECORD_LIST_PATTERN), F.when(may_be_number, text_only).otherwise(parsed))


def _literal_records(text: str | None):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return None
    out = []
    for record in value:
        rid = record.get("id")
        name = record.get("name")
        if type(rid) is not int or not (_INT_MIN <= rid <= _INT_MAX):
            rid = None
        if not isinstance(name, str):
            name = None
        out.append({"id": rid, "name": name})
    return out


@F.pandas_udf(GENRE_LIST)
def _literal_records_udf(cells: pd.Series) -> pd.Series:
    return cells.map(_literal_records)


def _literal_record(text: str | None):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    rid, name = value.get("id"), value.get("name")
    if type(rid) is not int or not (_INT_MIN <= rid <= _INT_MAX):
        rid = None
    if not isinstance(name, str):
        name = None
    return {"id": rid, "name": name}


@F.pandas_udf(GENRE_RECORD)
def _literal_record_udf(cells: pd.Series) -> pd.DataFrame:
    parsed = cells.map(_literal_record)
    return pd.DataFrame(
        {
            "id": parsed.map(lambda r: None if r is None else r["id"]).astype("Int32"),
            "name": parsed.map(lambda r: None if r is None else r["name"]),
        }
    )


def literal_records(c: Column | str) -> Column:
    """Parse a cell as a Python literal list of ``{'id', 'name'}`` records.

    Accepts what :func:`genre_records` rejects (None, True, False, backslash
    escapes such as ``\\xa0``). A lone record counts as a list of one; a null
    cell or one that is not such a literal gives null. ``id`` is kept only when
    it is an integer and ``name`` only when it is a string.

    Cells the JVM parser already handled are passed to the Python fallback as
    null, so only the rejected minority crosses into Python.
    """
    c = _col(c)
    strict = genre_records(c)
    fallback = _literal_records_udf(F.when(strict.isNull(), c))
    return F.coalesce(strict, fallback)


def literal_record(c: Column | str) -> Column:
    """Parse a cell holding one Python-literal record into ``struct<id, name>``.

    The struct is null when the text is null or not a record. Used for the
    collection column, whose records carry ``None`` fields that no JSON reader
    accepts.
    """
    c = _col(c)
    return F.when(c.isNotNull(), _literal_record_udf(c))
