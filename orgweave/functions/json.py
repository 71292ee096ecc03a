"""JSON checks and decoding as column expressions.

* ``single_json_value``: the value's normalised JSON text when the text is
  exactly one JSON value, else null.  Wrapping the text in brackets makes the
  parser reject trailing text, trailing commas and cut-off input.
* ``array_elements``: the elements of a JSON array as JSON text.
* ``is_json_object``: whether an element is a JSON object.
* ``field_type``: the JSON type of an object's field (null when absent).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgweave.functions.dates import parse_job_date
from orgweave.sources.entities import JSON_TYPES, SPARK_TYPES, EntitySpec

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LENIENT = {**STRICT, "allowUnquotedControlChars": "true"}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def single_json_value(text: Column, allow_control_chars: bool) -> Column:
    options = LENIENT if allow_control_chars else STRICT
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)
    # A closing bracket too many ends the list early, but breaks an object.
    field = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "map<string,string>", options)
    is_string = F.regexp_like(text, F.lit(r'^\s*"'))
    single = bound(wrapped, lambda values: F.when(F.size(values) == 1, F.when(is_string, F.trim(text)).otherwise(F.get(values, 0))))
    return F.when((F.trim(text) != "") & field.isNotNull(), single)


def array_elements(value_text: Column) -> Column:
    """Elements of a normalised JSON array text (null when it is not an array, or holds JSON strings)."""
    kind = F.schema_of_variant(F.try_parse_json(value_text))
    holds_text = F.coalesce(bound(kind, lambda k: k.startswith("ARRAY<STRING") | k.startswith("ARRAY<VARIANT")), F.lit(False))
    return F.when(value_text.startswith("[") & ~holds_text, F.from_json(value_text, "array<string>"))


def is_json_object(element: Column) -> Column:
    return F.coalesce(
        element.startswith("{") & F.from_json(element, "map<string,string>").isNotNull(), F.lit(False)
    )


def all_objects(elements: Column) -> Column:
    return F.forall(elements, lambda e: is_json_object(e))


def parsed(element: Column) -> Column:
    """The element as a VARIANT (elements are normalised, so control characters are escaped)."""
    return F.try_parse_json(element)


def field_type(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def field_type_ok(variant: Column, field: str, kind: str) -> Column:
    t = field_type(variant, field)
    return t.isNull() | t.isin(*JSON_TYPES[kind])


def typed_field(variant: Column, field: str, kind: str) -> Column:
    """The field's value in its Spark type, or null when absent, null or of the wrong JSON type.  Dates are job date texts."""
    if kind == "date":
        return parse_job_date(typed_field(variant, field, "string"))
    spark_type = SPARK_TYPES[kind].simpleString()
    return F.when(field_type_ok(variant, field, kind), F.try_variant_get(variant, f"$.{field}", spark_type))


def record_types_ok(variant: Column, spec: EntitySpec) -> Column:
    ok = variant.isNotNull()
    for field, kind in spec.fields:
        ok = ok & field_type_ok(variant, field, kind)
    return ok


def required_present(variant: Column, spec: EntitySpec) -> Column:
    ok = F.lit(True)
    for field in spec.required:
        t = field_type(variant, field)
        ok = ok & t.isNotNull() & (t != "VOID")
    return ok
