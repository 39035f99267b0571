"""Typed fields of parsed JSON (VARIANT) records.

A field is taken only when its JSON type matches: integers must be JSON
integers within 32-bit range, text must be a JSON string, and a "number" may
be any JSON number. Anything else (missing, null, another type) is NULL. This
is stricter than ``from_json``, which renders any token as text for a string
field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def int_field(record: Column, name: str) -> Column:
    v = _field(record, name)
    return F.when(_kind(v) == "BIGINT", F.try_variant_get(v, "$", "int"))


def string_field(record: Column, name: str) -> Column:
    v = _field(record, name)
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_field(record: Column, name: str) -> Column:
    v = _field(record, name)
    k = _kind(v)
    is_number = (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


FIELD_GETTERS = {"int": int_field, "string": string_field, "number": number_field}


def typed_fields(record: Column, spec) -> list[Column]:
    """Columns for a feed's ``(field, kind)`` spec, each aliased to the field name."""
    return [FIELD_GETTERS[kind](record, name).alias(name) for name, kind in spec]


def as_array(doc: Column) -> Column:
    """The JSON array's elements, NULL when the document is not an array."""
    return F.try_variant_get(doc, "$", "array<variant>")


def as_map(doc: Column) -> Column:
    """The JSON object's fields by name, NULL when the document is not an object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def is_object(doc: Column) -> Column:
    return as_map(doc).isNotNull()


def json_type(value: Column) -> Column:
    """One of null, string, number, boolean, array, object."""
    kind = F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID"))
    names = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}
    return F.coalesce(F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[kind], F.lit("number"))


def array_or_object(doc: Column) -> Column:
    """Records of a document that may be an array or one bare object."""
    return F.when(is_object(doc), F.array(doc)).otherwise(as_array(doc))
