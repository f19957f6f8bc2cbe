"""Typed access to JSON values held as Spark VARIANT.

Documents are parsed once with ``try_parse_json``; objects become ``map<string, variant>`` so that
keys the sync does not know survive a rewrite. Reading a value into a table column must respect its
JSON type: Spark's variant cast turns the string ``"12"`` into the number 12 and truncates ``1.5`` to
1, so every typed getter first checks the JSON type and yields null for a missing key, a JSON null
or a value of another type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_SCHEMA = r"\A(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))\z"


def variant_schema(v: Column) -> Column:
    """Spark's type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string.

    Null when the value itself is absent (a missing key). Only use on small values such as member
    fields: the type name of a container is computed over its whole content.
    """
    s = variant_schema(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _is_integral(v: Column) -> Column:
    s = variant_schema(v)
    as_double = F.try_variant_get(v, "$", "double")
    return s.rlike(INTEGRAL_SCHEMA) | (
        ((s == "DOUBLE") | (s == "FLOAT")) & (as_double == F.floor(as_double))
    )


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_schema(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    """The value when it is a JSON boolean, else null."""
    return F.when(variant_schema(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_long(v: Column) -> Column:
    """The value when it is an integral JSON number that fits 64 bits, else null."""
    return F.when(_is_integral(v), F.try_variant_get(v, "$", "bigint"))


def as_int(v: Column) -> Column:
    """The value when it is an integral JSON number that fits 32 bits, else null."""
    return F.when(_is_integral(v), F.try_variant_get(v, "$", "int"))


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for every other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; null for every other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def to_variant(c: Column) -> Column:
    """A typed column as a variant value, for building members and documents."""
    return c.cast("variant")


def json_text_variant(text: str) -> Column:
    """A JSON literal such as ``[]`` or ``"none"`` as a variant value."""
    return F.parse_json(F.lit(text))


def getter(typ: str):
    """The typed getter for a table column type name."""
    return {"string": as_string, "boolean": as_boolean, "bigint": as_long, "int": as_int}[typ]
