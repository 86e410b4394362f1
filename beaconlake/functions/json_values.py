"""Strict parsing of untrusted JSON. Values of an unexpected type become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions.numbers import finite_or_null

_DIGITS = r"-?(?:0|[1-9][0-9]*+)"
_INTEGER = rf"\A{_DIGITS}\z"
_NUMBER = rf"\A{_DIGITS}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
# Rounding a decimal takes time proportional to its exponent, so exponents are limited to four digits.
_BOUNDED_EXPONENT_NUMBER = rf"\A{_DIGITS}(?:\.[0-9]++)?(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_BASE64 = r"\A(?:[A-Za-z0-9+/]{4}){0,2}(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one JSON object with no duplicate keys.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed
    as ``[text, checksum]`` and accepted only if the second element matches the checksum.
    """
    checksum = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_fully_parsed = F.try_variant_get(parsed_array, "$[1]", "bigint") == checksum
    return F.when(
        is_fully_parsed & is_object(parsed_array, "$[0]"),
        variant_at(parsed_array, "$[0]"),
    )


def variant_at(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "variant")


def is_object(variant: Column, path: str) -> Column:
    """Check whether the value at ``path`` is an object. Only objects can be cast to a struct."""
    return F.try_variant_get(variant, path, "struct<_:string>").isNotNull()


def raw_text_at(variant: Column, path: str) -> Column:
    """Extract the value at ``path`` as unquoted text, to be validated by ``to_double`` or ``to_long``."""
    return F.try_variant_get(variant, path, "string")


def text_at(variant: Column, path: str) -> Column:
    """Extract the string at ``path``. Integers are also accepted and converted to strings."""
    text = raw_text_at(variant, path)
    return F.when(
        (F.schema_of_variant(variant_at(variant, path)) == "STRING")
        | text.rlike(_INTEGER),
        text,
    )


def to_double(text: Column) -> Column:
    """Parse a JSON number as a double. Return null if it is invalid or not finite."""
    return finite_or_null(F.when(text.rlike(_NUMBER), text).try_cast("double"))


def to_long(text: Column) -> Column:
    """Parse a JSON number as a long, rounding half away from zero. Return null if it is invalid or overflows."""
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint")).when(
        text.rlike(_BOUNDED_EXPONENT_NUMBER), rounded
    )


def type_name(variant: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    spark_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    matches_json_name = spark_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN")
    return (
        F.when(matches_json_name, F.lower(spark_type))
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )


def decode_binary_decimal(scale: Column, encoded: Column) -> Column:
    """Decode a decimal from its scale (0 to 18) and a Base64-encoded, big-endian signed integer of 1 to 8 bytes."""
    hex_digits = F.hex(F.unbase64(encoded))
    sign_extension = F.when(hex_digits >= "8", "F").otherwise("0")
    unscaled = F.conv(F.lpad(hex_digits, 16, sign_extension), 16, -10)
    value = F.concat(unscaled, F.lit("E-"), scale.cast("string")).cast("double")
    return F.when(
        scale.between(0, 18) & (encoded != "") & encoded.rlike(_BASE64), value
    )
