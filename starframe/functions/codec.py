"""Message codecs: rows to JSON objects and topic payloads back to star rows.

Payloads are UTF-8 JSON objects, one star per message. Missing numbers may be
the bare token NaN, which Spark's JSON reader accepts. The star key is decoded
as an exact decimal so that a 64-bit key survives, and so that a key written in
floating notation (``5.115808076694554e+16``) becomes the integer it spells.

Each payload is parsed once, whatever a job needs of it: the parsed fields
leave a generator, which the optimizer doesn't copy into the columns built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe.functions.cleaning import nan_to_null
from starframe.schema import MEASURES, MESSAGE_NUMBER_FIELDS

# A last field with the payload's own hash: read back only if the parser took the payload whole.
_END, _CORRUPT = "_end", "_corrupt_record"
_PARSED = T.StructType([T.StructField("source_id", T.StringType()), T.StructField("phot_variable_flag", T.StringType())]
                       + [T.StructField(c, T.DoubleType()) for c in MESSAGE_NUMBER_FIELDS]
                       + [T.StructField(_END, T.LongType()), T.StructField(_CORRUPT, T.StringType())])
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# The parser reads some quoted strings, such as "NaN", as numbers; a letter more and none is.
_QUOTED = rf'("(?:source_id|{"|".join(MESSAGE_NUMBER_FIELDS)})"\s*:\s*")'
# A key that is a JSON number is read as text, which keeps all its digits.
_KEY_NUMBER = r'("source_id"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[\s,}])'


# A flag that is a JSON string gets a mark, which tells it from other values read as text.
_FLAG = r'("phot_variable_flag"\s*:\s*")'


def decoded_messages(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                     fields: list[str] = MEASURES) -> DataFrame:
    """The named extra columns, ``status`` and the star columns of every payload: its key and ``fields``.

    ``status`` is the first problem, or 'ok': null_value, empty (blank),
    bad_json (not UTF-8 or not exactly one JSON object; bare NaN is a number),
    no_source_id (absent, null, or not an integer JSON number), bad_field (a
    numeric field holding a non-number). Unknown fields don't matter. A key
    beyond 64 bits is NULL, and so is a measure that is absent, null, NaN or
    not a JSON number. What is not one JSON object gives only NULLs.
    """
    value = F.col(value_col)
    text = value.cast("string")
    ended = F.regexp_replace(text, F.lit(r"\}[ \t\r\n]*\z"),
                             F.concat(F.lit(f',"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}")))
    ended = F.regexp_replace(F.regexp_replace(ended, _QUOTED, "$1x"), _KEY_NUMBER, '$1"$2"')
    if "phot_variable_flag" in fields:
        ended = F.regexp_replace(ended, _FLAG, "$1=")
    parsed = df.select(*(keep or []), value.alias("_value"), F.inline(F.array(F.from_json(ended, _PARSED, _OPTIONS))))

    text = F.col("_value").cast("string")
    whole = F.coalesce((F.col(_END) == F.xxhash64(text)) & F.is_valid_utf8(F.col("_value").cast("binary")), F.lit(False))
    exact = F.col("source_id").try_cast(T.DecimalType(38, 18))
    integer = F.coalesce(exact == F.floor(exact), F.col("source_id").try_cast("double").isNotNull())
    status = (F.when(F.col("_value").isNull(), "null_value")
              .when(F.regexp_like(text, F.lit(r"\A\s*\z")), "empty")
              .when(F.regexp_like(text, F.lit(r"\A\s*\{\s*\}\s*\z")), "no_source_id")
              .when(~whole, "bad_json").when(~integer, "no_source_id")
              .when(F.col(_CORRUPT).isNotNull(), "bad_field").otherwise("ok"))
    key = F.when(whole & (exact == F.floor(exact)), exact.cast(T.DecimalType(38, 0)).try_cast("long"))
    flag = F.when(F.startswith(F.col("phot_variable_flag"), F.lit("=")), F.substr("phot_variable_flag", F.lit(2)))
    values = {c: flag if c == "phot_variable_flag" else nan_to_null(F.col(c)) for c in fields}
    return parsed.select(*(keep or []), status.alias("status"), key.alias("source_id"),
                         *(F.when(whole, value).alias(c) for c, value in values.items()))


def decode_messages(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The star columns of every payload and the named extra columns; see ``decoded_messages``."""
    return decoded_messages(df, value_col, keep).drop("status")


def json_message(df: DataFrame, columns: list[str]) -> Column:
    """One JSON object per row over ``columns``; NaN and NULL are written as null."""
    fields = []
    for name in columns:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
