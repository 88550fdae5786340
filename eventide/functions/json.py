"""Typed access to JSON held in Spark's VARIANT type.

Casting a variant converts between types (the number 7 reads as the string "7"), so
every accessor here tests the JSON type first and returns null on a mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold an integral JSON number.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Variant type names of floating point JSON numbers.
FLOAT_KINDS = ("FLOAT", "DOUBLE")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark's plain parser gives up on a single string longer than this.
LONG_TEXT = 20_000_000
# The other parser then has to be as strict.
STRICT = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; null when the text is not JSON.

    Also null for JSON beyond the 128 MiB that a variant can hold, see ``too_large``.
    """
    t = col_(text)
    return F.coalesce(F.try_parse_json(t), F.when(F.length(t) > LONG_TEXT, F.from_json(t, "variant", STRICT)))


def too_large(text: Column | str, parsed: Column | str) -> Column:
    """Whether ``text`` is a JSON object that ``parse`` could not hold."""
    t = col_(text)
    return col_(parsed).isNull() & (F.length(t) > LONG_TEXT) & F.json_object_keys(t).isNotNull()


def field(v: Column | str, path: str) -> Column:
    """The JSON value at ``path`` as a variant (a JSON null stays a non-null variant)."""
    return F.try_variant_get(col_(v), path, "variant")


def kind(v: Column | str) -> Column:
    """Variant type name of a value, e.g. STRING, BIGINT, DECIMAL(15,2), OBJECT<...>."""
    return F.schema_of_variant(col_(v))


def is_number(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS, *FLOAT_KINDS) | k.startswith("DECIMAL")


def is_integer(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS) | k.rlike(r"^DECIMAL\(\d+,0\)$")


def json_type(v: Column | str) -> Column:
    """One of string, number, boolean, null, object, array; null for a missing value."""
    k = kind(v)
    return (
        F.when(k == "STRING", F.lit("string"))
        .when(is_number(k), F.lit("number"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k == "VOID", F.lit("null"))
        .when(k.startswith("OBJECT"), F.lit("object"))
        .when(k.startswith("ARRAY"), F.lit("array"))
    )


def string_value(v: Column | str) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(kind(v) == "STRING", F.try_variant_get(col_(v), "$", "string"))


def is_true(v: Column | str) -> Column:
    """True only for the JSON literal true; false for anything else, missing included."""
    return F.coalesce(
        F.when(kind(v) == "BOOLEAN", F.try_variant_get(col_(v), "$", "boolean")), F.lit(False)
    )


def integer_value(v: Column | str) -> Column:
    """The value if it is an integral JSON number that fits a long, else null."""
    return F.when(is_integer(kind(v)), F.try_variant_get(col_(v), "$", "bigint"))


def number_value(v: Column | str) -> Column:
    """The value as a double if it is a JSON number, else null."""
    return F.when(is_number(kind(v)), F.try_variant_get(col_(v), "$", "double"))


def string_at(v: Column | str, path: str) -> Column:
    return string_value(field(v, path))


def floor_number(v: Column | str) -> Column:
    """Floor of a JSON number as decimal(38,0); null for non-numbers and values that do
    not fit. Doubles (numbers written with an exponent) floor exactly as doubles while
    they fit a long; decimal literals floor exactly as decimals of up to 18 fractional
    digits."""
    k = kind(v)
    dbl = F.try_variant_get(col_(v), "$", "double")
    exact = F.try_variant_get(col_(v), "$", "decimal(38,18)")
    return (
        F.when(k.isin(*FLOAT_KINDS),
               F.when((dbl >= F.lit(-float(1 << 63))) & (dbl < F.lit(float(1 << 63))), F.floor(dbl).cast("decimal(38,0)")))
        .when(is_number(k), F.floor(exact).cast("decimal(38,0)"))
    )
