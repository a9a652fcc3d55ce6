"""Strict validation and parsing of individual CSV lines.

Spark's CSV parser accepts malformed quoting and rounds excess decimal places, so each line is
validated against RFC 4180, and its numeric fields against their types, before parsed values
are used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_csv
from pyspark.sql.types import DecimalType, NumericType, StructType

from tallymart.functions.rows import all_of

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether the line is a header matching the schema's column names."""
    return line == ",".join(schema.names)


def is_well_formed(line: Column, schema: StructType) -> Column:
    """Check whether the line has valid quoting and exactly one field per column."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(schema) - 1}}}\z")


def parse_text_fields(line: Column, schema: StructType) -> Column:
    """Parse a well-formed line into a struct of unquoted strings. Empty fields become null."""
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    return from_csv(line, string_schema, {"escape": '"'})


def has_plain_numbers(fields: Column, schema: StructType) -> Column:
    """Check whether every numeric field is empty or a plain number that casts losslessly."""
    return all_of(
        _is_plain_number(fields[column.name], column.dataType)
        for column in schema
        if isinstance(column.dataType, NumericType)
    )


def _is_plain_number(text: Column, data_type: NumericType) -> Column:
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    is_valid = (
        text.rlike(rf"\A-?[0-9]++{fraction_pattern}\z")
        & text.try_cast(data_type).isNotNull()
    )
    return text.isNull() | is_valid
