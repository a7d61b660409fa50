"""Column helpers shared by the trip and document jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of trip times in the exports: the operator's own and the ISO-like one.
TRIP_TIME_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")

# English day names, Monday first, and the weekday-mask letter of each.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
DAY_LETTERS = ("M", "T", "W", "R", "F", "S", "U")

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_time(c: str | Column) -> Column:
    """Parse a trip time text; other text or NULL gives NULL."""
    c = col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in TRIP_TIME_FORMATS])


# White space trimmed around values: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\u000b\f"


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (the characters in ``WHITE_SPACE``)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def rider_type(c: str | Column) -> Column:
    """'Subscriber' or 'Customer' ignoring case and surrounding space, else NULL."""
    v = F.lower(strip_ws(c))
    return F.when(v == "subscriber", F.lit("Subscriber")).when(v == "customer", F.lit("Customer"))


def zip5(c: str | Column) -> Column:
    """Five-digit postal code, 'missing' or 'invalid'."""
    v = strip_ws(c)
    return (
        F.when(v.isNull() | (v == "") | (F.lower(v) == "nil"), F.lit("missing"))
        .when(v.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.substring(v, 1, 5))
        .otherwise(F.lit("invalid"))
    )


def iso_weekday(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(ts) + 1


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad / 2
    dlon = (lon2 - lon1) * rad / 2
    a = F.pow(F.sin(dlat), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def fingerprint(fields: Sequence[tuple[str, Column]]) -> Column:
    """Lower-case hex MD5 of the compact JSON object of named values, NULL as null.

    Unlike Spark's ``hash``/``xxhash64`` it keeps NULLs and field order, so
    ``(NULL, 'a')`` and ``('a', NULL)`` differ and NULL differs from ''.
    """
    doc = F.to_json(F.struct(*[c.alias(name) for name, c in fields]), {"ignoreNullFields": "false"})
    return F.md5(doc)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal only to NULL."""
    return ~a.eqNullSafe(b)


def join_list(values: Column) -> Column:
    """Join a string array with commas, skipping NULLs; NULL or empty gives ''."""
    return F.concat_ws(",", values)


def json_array_text(values: Column) -> Column:
    """A numeric array as compact JSON text ([1,2]); NULL gives ''."""
    return F.coalesce(F.to_json(values), F.lit(""))


def weekday_mask(days_text: Column) -> Column:
    """Seven letters MTWRFSU, upper-case iff the full day name occurs (case-sensitive)."""
    text = F.coalesce(days_text, F.lit(""))
    return F.concat(
        *[
            F.when(text.contains(name), F.lit(letter)).otherwise(F.lit(letter.lower()))
            for name, letter in zip(DAY_NAMES, DAY_LETTERS)
        ]
    )


def whole_list_flag(values: Column, token: str) -> Column:
    """True only when the lower-cased comma-joined list equals the token; never NULL."""
    return F.lower(join_list(values)) == F.lit(token)


def any_element_flag(values: Column, token: str) -> Column:
    """True when some lower-cased element equals the token; never NULL."""
    return F.coalesce(F.exists(values, lambda x: F.lower(x) == F.lit(token)), F.lit(False))


def json_string(c: str | Column) -> Column:
    """The value as a JSON string literal, quotes and backslashes escaped."""
    arr = F.to_json(F.array(col(c)))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def day_of_epoch_millis(ms: Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds count; NULL beyond the year 9999."""
    days = F.floor(ms / F.lit(86400000))
    days = F.when(days.between(-719162, 2932896), days).try_cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
