"""Column expressions that read typed values out of raw spreadsheet text.

Every parser returns NULL for text it cannot read; callers decide whether that is a
problem (for example, an empty downtime means 0, an empty quantity is unreadable).
Nothing here raises on bad input, so one bad cell never aborts a job under ANSI mode.

The ``*_text`` forms take text that is already trimmed; the conform jobs trim every
column once in an earlier projection and then parse, so no regular expression runs
more often than needed and each projection stays small enough for code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType

INT_MAX = 2147483647
SMALLINT_MAX = 32767

LOT_CODE_PATTERN = r"^LOT(?:-|_| +)([0-9]{8})(?:-|_| +)([0-9]+)$"


WHITE_SPACE = " \t\n\r\f\u000b"


def strip(c: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def squeeze_text(text: Column) -> Column:
    """Read inner runs of white space in trimmed text as one space."""
    return F.regexp_replace(text, r"\s+", " ")


def blank_text(text: Column) -> Column:
    """True when trimmed text is NULL or empty."""
    return text.isNull() | (text == "")


def blank(c: Column) -> Column:
    return blank_text(strip(c))


def lot_code_parts(text: Column) -> tuple[Column, Column]:
    """(date digits, sequence digits) of upper-cased trimmed text; empty if no match."""
    return F.regexp_extract(text, LOT_CODE_PATTERN, 1), F.regexp_extract(text, LOT_CODE_PATTERN, 2)


def digits_to_date(ymd: Column) -> Column:
    """The calendar date written as eight digits YYYYMMDD, or NULL if there is none.

    The pattern is parsed strictly, so an impossible day such as 20250230 gives NULL.
    """
    return F.try_to_date(ymd, "yyyyMMdd")


def lot_code_from_parts(ymd: Column, seq: Column) -> Column:
    """Canonical code from the parts, or NULL when they do not form a readable code."""
    number = F.regexp_replace(seq, r"^0+(?=[0-9])", "")
    padded = F.when(F.length(number) < 3, F.lpad(number, 3, "0")).otherwise(number)
    real_date = digits_to_date(ymd).isNotNull()
    return F.when((ymd != "") & real_date, F.concat(F.lit("LOT-"), ymd, F.lit("-"), padded))


def normalize_lot_code(raw: Column) -> Column:
    """Canonical ``LOT-YYYYMMDD-NNN`` form of a typed lot code, or NULL if unreadable.

    Readable: after trimming and ignoring case, ``LOT``, a separator ('-', '_' or one
    or more spaces), eight digits forming a real calendar date, a separator, and one or
    more digits. The sequence number loses its leading zeros and is padded back to at
    least three digits. Nothing else is guessed.
    """
    return lot_code_from_parts(*lot_code_parts(F.upper(strip(raw))))


def date_text(text: Column) -> Column:
    """YYYY-MM-DD, MM/DD/YYYY, or YYYY-MM-DD followed by a time (ignored); a real date."""
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
    us = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
    ymd = (
        F.when(text.rlike(iso), F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2)))
        .when(text.rlike(us), F.concat(F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)))
    )
    return digits_to_date(ymd)


def parse_date(raw: Column) -> Column:
    return date_text(strip(raw))


def count_text(text: Column, maximum: int = INT_MAX) -> Column:
    """Non-negative whole number: digits, optionally grouped by commas in threes."""
    ok = text.rlike(r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$")
    value = F.when(ok, F.regexp_replace(text, ",", "").try_cast("decimal(38,0)"))
    return F.when(value <= maximum, value.cast("bigint"))


def int_text(text: Column) -> Column:
    return count_text(text, INT_MAX).cast(IntegerType())


def parse_int(raw: Column) -> Column:
    return int_text(strip(raw))


def minutes_text(text: Column) -> Column:
    """Downtime minutes: empty is 0; digits, optionally '.' and zeros; at most 32767."""
    ok = text.rlike(r"^[0-9]+(\.0+)?$")
    value = F.when(ok, F.regexp_replace(text, r"\.0+$", "").try_cast("decimal(38,0)"))
    return F.when(blank_text(text), F.lit(0)).when(value <= SMALLINT_MAX, value).cast(ShortType())


def yes_no_text(text: Column) -> Column:
    """yes/y/true -> true; no/n/false/empty -> false; anything else NULL."""
    lowered = F.lower(text)
    return (
        F.when(blank_text(text), F.lit(False))
        .when(lowered.isin("yes", "y", "true"), F.lit(True))
        .when(lowered.isin("no", "n", "false"), F.lit(False))
    )


def label_text(text: Column, labels: list[str], squeeze_space: bool = False) -> Column:
    """The canonical label equal to trimmed text ignoring case, or NULL."""
    lowered = F.lower(squeeze_text(text) if squeeze_space else text)
    mapping = F.create_map(*[x for label in labels for x in (F.lit(label.lower()), F.lit(label))])
    return F.try_element_at(mapping, lowered)


def optional_text(text: Column, max_len: int | None = None) -> tuple[Column, Column]:
    """(value, fails) of trimmed text: empty gives NULL; over ``max_len`` characters fails."""
    value = F.when(~blank_text(text), text)
    fails = F.lit(False) if max_len is None else F.coalesce(F.length(value) > max_len, F.lit(False))
    return F.when(~fails, value), fails
