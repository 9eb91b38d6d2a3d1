"""Column functions that type raw text strictly.

Each parser accepts exactly one written form and gives NULL for anything else, so a
malformed value never raises and never turns into a plausible wrong number. They are
plain Catalyst expressions (regular expressions and casts), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that may surround a number: space, tab, line feed, carriage return,
# vertical tab and form feed.
_WS = r"[ \t\n\r\x0b\x0c]*"

SIGNED_INT_PATTERN = rf"^{_WS}[+-]?[0-9]+{_WS}$"
UNSIGNED_INT_PATTERN = rf"^{_WS}[0-9]+{_WS}$"
DECIMAL_PATTERN = rf"^{_WS}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}$"

# Full English month names, in calendar order.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
LONG_DATE_PATTERN = r"^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}$"
LONG_DATE_FORMAT = "MMMM d, yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column) -> Column:
    """True when a raw text field is absent: NULL, the two characters ``\\N``, or empty."""
    c = _col(c)
    return c.isNull() | (c == F.lit("\\N")) | (c == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """The raw text with ``\\N`` and the empty string read as NULL."""
    c = _col(c)
    return F.when(~missing(c), c)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}|{_WS}$", "")


def is_int32_text(c: str | Column, signed: bool = True) -> Column:
    """True when the text spells a 32-bit integer in ASCII digits (optionally signed)."""
    c = _col(c)
    pattern = SIGNED_INT_PATTERN if signed else UNSIGNED_INT_PATTERN
    return F.coalesce(c.rlike(pattern) & _strip(c).try_cast("int").isNotNull(), F.lit(False))


def parse_int32(c: str | Column, signed: bool = True) -> Column:
    """32-bit integer spelled by ASCII digits with an optional sign; NULL otherwise.

    Surrounding white space is ignored. ``1999.5``, ``19 99``, full-width digits and
    values outside the 32-bit range give NULL.
    """
    c = _col(c)
    pattern = SIGNED_INT_PATTERN if signed else UNSIGNED_INT_PATTERN
    return F.when(c.rlike(pattern), _strip(c).try_cast("int"))


def is_decimal_text(c: str | Column) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_float32(c: str | Column) -> Column:
    """The 32-bit float nearest the decimal number the text spells; NULL otherwise.

    Accepted: optional sign, digits with at most one point, optional exponent, surrounding
    white space. ``7,5``, ``n/a`` and ``10.0.1`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), _strip(c).try_cast("float"))


def parse_double(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), _strip(c).try_cast("double"))


def parse_long_date(c: str | Column) -> Column:
    """Date written as ``September 25, 2021`` (full English month name); NULL otherwise.

    Surrounding white space is removed first. Other layouts (``2021-09-25``,
    ``Sep 25, 2021``) and impossible dates (``February 30, 2020``) give NULL.
    """
    t = _strip(_col(c))
    return F.when(t.rlike(LONG_DATE_PATTERN), F.try_to_date(t, LONG_DATE_FORMAT))


def typed_events(rows: DataFrame, *others: str) -> DataFrame:
    """Viewing events from all-string columns, and the ``others`` as they are; a number or time that can't be read is NULL."""
    kinds = {"event_id": "long", "user_id": "long", "rating": "double", "event_time": "timestamp", "received_at": "timestamp"}
    return rows.withColumns({c: F.col(c).try_cast(kind) for c, kind in kinds.items()}).select(
        "event_id", "user_id", "show_id", "rating", "event_time", "received_at", "device", *others
    )


def event_texts(events: DataFrame) -> DataFrame:
    """The columns of ``events`` as text that ``typed_events`` reads back unchanged; times name their offset."""
    form = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    return events.select(*(
        F.date_format(f.name, form).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name).cast("string").alias(f.name)
        for f in events.schema.fields
    ))
