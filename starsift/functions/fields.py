"""Strict conversion of delimited text fields to a declared schema.

Spark's CSV source validates a value only when a query reads its column, so the rows it keeps vary
between queries. Here a single expression validates the whole record and reports the error.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, size, when
from pyspark.sql.types import StructType

from starsift.functions.columns import is_finite

INTEGER = r"[+-]?[0-9]+"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maps each validated type to its regex pattern and the error code for invalid values.
_CHECKED_TYPES = {
    "int": (INTEGER, "bad_integer"),
    "bigint": (INTEGER, "bad_integer"),
    "double": (NUMBER, "bad_number"),
    "date": (DATE, "bad_date"),
}


def get_validation_error(fields: Column, schema: StructType) -> Column:
    """Validate an array of text fields against ``schema`` and return the first error, or null."""
    error = when(size(fields) != len(schema), "field_count")
    type_names = [field.dataType.simpleString() for field in schema]
    for type_name, (pattern, error_code) in _CHECKED_TYPES.items():
        invalid_conditions = [
            _is_invalid_field(fields[position], type_name, pattern)
            for position, field_type in enumerate(type_names)
            if field_type == type_name
        ]
        if invalid_conditions:
            error = error.when(reduce(or_, invalid_conditions), error_code)
    return error


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast text fields to the columns of ``schema`` by position. Empty fields become null."""
    empty_string = lit("")
    return [
        nullif(get(fields, position), empty_string)
        .try_cast(field.dataType)
        .alias(field.name)
        for position, field in enumerate(schema)
    ]


def _is_invalid_field(text: Column, type_name: str, pattern: str) -> Column:
    value = text.try_cast(type_name)
    in_range = is_finite(value) if type_name == "double" else value.isNotNull()
    return (text != "") & ~(text.rlike(rf"\A{pattern}\z") & in_range)
