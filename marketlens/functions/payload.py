"""The JSON message payload: encoding bars and decoding ticks.

A payload counts only if it is one JSON object and nothing else; any other text
decodes to null.  Fields are taken by exact, case-sensitive name, and a field
whose JSON value has another type than declared (``""`` for a price,
``125000.0`` for a volume, a number for a ticker) is null on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import iso_date_text
from marketlens.functions.numbers import nan_to_null
from marketlens.schemas import TICK_SCHEMA

TEXT_FIELDS = ("Ticker", "Company_Name", "Sector", "Industry")
NUMBER_FIELDS = ("Open", "High", "Low", "Close", "Adj_Close")
#: Single quotes, NaN and Infinity are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: A field name that no payload can know.
END = f"end-{uuid.uuid4().hex}"


def payload_text(value: Column) -> Column:
    """The message value (UTF-8 bytes) as text."""
    return value.cast("string")


def _text_or_null(value: Column) -> Column:
    """A JSON value as text if it is a string; numbers, objects and the like are null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_fields(text: Column, schema: T.StructType | str = TICK_SCHEMA) -> Column:
    """The given fields of a payload text as a struct, null unless the text is one JSON object.

    The parser stops after the first value, so the text is parsed as the first of
    two array elements, the second being a mark of our own: whatever follows the
    object then breaks the array or keeps the mark from its place.  Text fields are
    read as variants, which remember the JSON type.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in fields}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":1}}]')), T.ArrayType(T.StructType(
        [T.StructField(f.name, T.VariantType() if is_text[f.name] else f.dataType) for f in fields]
        + [T.StructField(END, T.IntegerType())])), STRICT_JSON)

    def only(values: Column) -> Column:
        first = values[0]
        return F.when((F.size(values) == 2) & first.isNotNull() & values[1][END].isNotNull(), F.struct(
            *[(_text_or_null(first[name]) if is_text[name] else first[name]).alias(name) for name in is_text]))

    return F.transform(F.array(parsed), only)[0]  # names the parsed value, so that it is parsed once


def encode_bar(date: Column, row_cols: dict[str, Column]) -> Column:
    """One bar as a JSON object text.

    ``Date`` is ``YYYY-MM-DD``; text fields send null as ``""``; a null or NaN
    number is left out of the object; ``Volume`` stays an integer.
    """
    fields = [iso_date_text(date).alias("Date")]
    for name in TEXT_FIELDS:
        fields.append(F.coalesce(row_cols[name], F.lit("")).alias(name))
    for name in NUMBER_FIELDS:
        fields.append(nan_to_null(row_cols[name]).alias(name))
    fields.append(row_cols["Volume"].cast("long").alias("Volume"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
