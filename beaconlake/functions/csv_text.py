"""Parse and format CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions.clock import DATE_PATTERN, TIME_PATTERN

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?[0-9]++(?:\.[0-9]++)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}[T ]{TIME_PATTERN}(?:\.[0-9]++)?",
}


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into unquoted fields, converting empty fields to null.

    Return null unless the line has exactly ``num_fields`` well-formed fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")), unquote
    )
    return F.when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),){{{num_fields}}}\z"), fields
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, or return null if it is malformed. Spark's casts alone are too permissive."""
    return (
        text
        if data_type == "string"
        else F.when(
            text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
        )
    )


def format_field(value: Column, data_type: str, time_separator: str) -> Column:
    """Format a value as CSV text, avoiding scientific notation and truncating timestamps to milliseconds."""
    text = value.cast("string")
    if data_type == "double":
        exponent = F.substring_index(text, "E", -1).cast("int")
        decimal_places = F.greatest(
            F.length(F.regexp_extract(text, r"\.([0-9]+)E", 1)) - exponent, F.lit(1)
        )
        fixed_point = F.printf(
            F.concat(F.lit("%."), decimal_places.cast("string"), F.lit("f")), value
        )
        return F.when(text.contains("E"), fixed_point).otherwise(text)
    if data_type == "timestamp_ntz":
        date_part = F.substring(text, 1, 10)
        time_part = F.substring(text, 12, 8)
        fraction = F.substring(text, 21, 3)
        return F.concat(
            date_part,
            F.lit(time_separator),
            time_part,
            F.lit("."),
            F.rpad(fraction, 3, "0"),
        )
    return text
