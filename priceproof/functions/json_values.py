"""Strict JSON parsing with VARIANT columns.

``from_json`` coerces the number 7 to the string "7" and ignores trailing text, which are
exactly the errors that validation of model responses needs to catch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def parse_json_strict(text: Column | str) -> Column:
    """Parse a string as a VARIANT, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel, which is the second element only if nothing follows the value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    valid_pairs = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return try_variant_get(get(valid_pairs, 0), "$[0]", "variant")


def json_field(value: Column | str, name: str) -> Column:
    """Extract a field from a JSON object; null if the field is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Cast a JSON number or plain decimal string to double; null for anything else."""
    value_type = schema_of_variant(value)
    is_number = when(
        value_type == "STRING", value.cast("string").rlike(_PLAIN_NUMBER)
    ).otherwise(value_type != "BOOLEAN")
    return when(is_number, value.try_cast("double"))


def first_field_as_array(text: Column | str) -> Column:
    """Return the first field of a JSON object, regardless of its key; null if it is not an array."""
    fields = parse_json_strict(text).try_cast("map<string, variant>")
    return try_element_at(fields, get(json_object_keys(text), 0)).try_cast(
        "array<variant>"
    )


def parse_json_fields(text: Column | str, fields_ddl: str) -> Column:
    """Parse the fields declared in ``fields_ddl``, returning null unless the text is exactly one JSON object.

    Unlike VARIANT parsing, this accepts objects with duplicate keys and keeps the last value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"seal":'), sentinel.cast("string"), lit("}]")
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pairs = array(
        from_json(
            wrapped, f"array<struct<{fields_ddl}, seal: variant>>", strict_options
        )
    )
    return get(
        get(
            F.filter(
                pairs, lambda pair: get(pair, 1)["seal"].try_cast("bigint") == sentinel
            ),
            0,
        ),
        0,
    )
