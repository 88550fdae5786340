"""Normalisation of mixed raw event timestamps to epoch milliseconds.

Feeds encode event time as epoch seconds or milliseconds, as numbers or digit strings,
with fractions, or as ISO 8601 / RFC 1123 text. The rules, in order:

1. A JSON number is floored first, then multiplied by 1000 when below 10^12 (so it was
   seconds). Fractions are lost; zero and negatives are valid.
2. A string of ASCII digits follows the same threshold on its integer value.
3. Any other non-empty string is read as ISO 8601 (a missing offset means UTC) or as
   RFC 1123 text. A bare clock time or an impossible date is invalid.
4. Everything else, and any value that overflows a long, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions import json as J

SECONDS_LIMIT = 10**12  # values below this are epoch seconds, at or above epoch milliseconds
ISO_PREFIX = r"^\d{4}-\d{2}"
# Date, optional time with optional fraction, optional offset; nothing after it.
ISO_TEXT = (
    r"\A\d{4}-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?\s?([Zz]|[+-]\d{2}(:?\d{2})?)?)?)?\z"
)
# RFC 1123 text names its zone (GMT) or gives its offset (+0200).
RFC1123_PATTERNS = ("d MMM yyyy HH:mm:ss z", "d MMM yyyy HH:mm:ss xx")


def _exact_number(v: Column) -> Column:
    # decimal(38,18) holds every long plus fractions; larger values overflow to null.
    return F.try_variant_get(v, "$", "decimal(38,18)")


def ms_from_number(num: Column) -> Column:
    """Floor a numeric value and scale seconds to milliseconds; null on overflow."""
    floored = F.floor(num)
    scaled = F.when(floored < F.lit(SECONDS_LIMIT), floored * F.lit(1000)).otherwise(floored)
    return scaled.try_cast("bigint")


def ms_from_text(s: Column) -> Column:
    """Epoch ms from ISO 8601 or RFC 1123 text, null when it is neither."""
    # Spark's cast needs seconds; ISO 8601 allows hh:mm, so add ":00" where it is missing.
    iso = F.regexp_replace(F.replace(s, F.lit(","), F.lit(".")), r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=$|[Zz+-])", "$1:00")
    iso_ts = F.when(s.rlike(ISO_TEXT), iso.try_cast("timestamp"))
    rfc = F.regexp_replace(s, r"^\s*[A-Za-z]{3},\s*", "")
    rfc_ts = F.when(~s.rlike(ISO_PREFIX), F.coalesce(*[F.try_to_timestamp(rfc, F.lit(p)) for p in RFC1123_PATTERNS]))
    return F.unix_millis(F.coalesce(iso_ts, rfc_ts))


def normalize_timestamp(raw: Column | str) -> Column:
    """Epoch milliseconds (long) from a raw JSON timestamp held as a variant."""
    v = J.col_(raw)
    k = J.kind(v)
    s = F.try_variant_get(v, "$", "string")
    digits = s.rlike(r"\A[0-9]+\z")
    return (
        F.when(J.is_number(k), ms_from_number(J.floor_number(v)))
        .when((k == "STRING") & digits, ms_from_number(s.try_cast("decimal(38,0)")))
        .when((k == "STRING") & (s != ""), ms_from_text(s))
    )


def timestamp_encoding(raw: Column | str) -> Column:
    """Name the encoding of a raw timestamp, to check parsing rules against traffic.

    ms_number, seconds_number, fractional_number, ms_digits, seconds_digits, date_text,
    or other (missing, null, empty string, boolean, array, object).
    """
    v = J.col_(raw)
    k = J.kind(v)
    exact = _exact_number(v)
    approx = F.try_variant_get(v, "$", "double")
    fractional = F.coalesce(exact != F.floor(exact), approx != F.floor(approx))
    large = F.coalesce(exact >= F.lit(SECONDS_LIMIT), approx >= F.lit(float(SECONDS_LIMIT)))
    s = F.try_variant_get(v, "$", "string")
    digits = s.rlike(r"\A[0-9]+\z")
    digit_value = s.try_cast("decimal(38,0)")
    return (
        F.when(J.is_number(k) & fractional, F.lit("fractional_number"))
        .when(J.is_number(k) & large, F.lit("ms_number"))
        .when(J.is_number(k), F.lit("seconds_number"))
        .when((k == "STRING") & digits & (digit_value < SECONDS_LIMIT),
              F.lit("seconds_digits"))
        .when((k == "STRING") & digits, F.lit("ms_digits"))
        .when((k == "STRING") & (s != ""), F.lit("date_text"))
        .otherwise(F.lit("other"))
    )
