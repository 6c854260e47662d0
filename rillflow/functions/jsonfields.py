"""Lenient decoding of JSON objects held in text columns.

A record is decodable when its text is exactly one JSON object. Fields are
read by their JSON type: a declared string field takes only JSON strings, and
an integer field takes JSON integers or text holding a decimal integer. Any
other value, a missing field or JSON null gives null for that field only.
Parsing uses Spark's variant type, which keeps the work inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.text import lenient_int32

# Only what the JSON standard allows: no quotes other than double ones, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object, with nothing but white space around it.

    As the first of two elements of an array, it must leave the second one whole.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"#end"]')), "array<string>", STRICT)
    return text.rlike(r"\A\s*\{") & (F.size(parts) == 2) & F.coalesce(F.get(parts, F.lit(1)) == "#end", F.lit(False))


def json_object(text: Column, names: Sequence[str]) -> Column:
    """The fields ``names`` as variants when ``text`` is one JSON object, else null.

    Of a repeated field one value counts, whatever the session's settings.
    """
    fields = T.StructType([T.StructField(name, T.VariantType()) for name in names])
    return F.when(is_json_object(text), F.from_json(text, fields, STRICT))


def _field_type(obj: Column, name: str) -> Column:
    return F.schema_of_variant(obj[name])


def json_string_field(obj: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string (kept exactly as written), else null."""
    return F.when(_field_type(obj, name) == "STRING", F.try_variant_get(obj[name], "$", "string"))


def json_int32_field(obj: Column, name: str) -> Column:
    """Field ``name`` as a 32-bit integer.

    Accepts a JSON integer, or a JSON string holding a decimal integer once white
    space is trimmed. Values outside the 32-bit range, fractions and every
    other JSON type give null.
    """
    kind = _field_type(obj, name)
    return (
        F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(obj[name], "$", "int"))
        .when(kind == "STRING", lenient_int32(F.try_variant_get(obj[name], "$", "string")))
    )
