"""Splitting delimited lines into fields and reading integers from them.

A line is split on every occurrence of its delimiter, scanning left to right.
Leading and inner empty fields are kept; trailing empty fields are dropped.
Text is never trimmed, case-folded or normalised. An integer field is an
optional sign followed by ASCII digits that fits a signed 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits, up to the very end of the text. ``\z`` is
# used instead of ``$`` because ``$`` also matches before a trailing '\r'.
INT_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
# A timestamp counts microseconds in 64 bits.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _trailing_delimiters(delimiter: str) -> str:
    """Regex for the run of delimiters that ``String.split`` turns into trailing
    empty fields.

    Matches are found left to right without overlap, so for a delimiter made of
    one repeated character (such as '::') a final run of that character only
    yields empty fields when the run, counted from its first character, is a
    whole number of delimiters.
    """
    quoted = "\\Q" + delimiter + "\\E"
    if len(delimiter) == 1:
        return f"(?:{quoted})+\\z"
    if len(set(delimiter)) == 1:
        return f"(?<!\\Q{delimiter[0]}\\E)(?:{quoted})+\\z"
    raise ValueError(f"unsupported delimiter {delimiter!r}: use one character or one "
                     "repeated character")


def split_fields(line: Column, delimiter: str) -> Column:
    """Fields of ``line`` split on the literal ``delimiter``, trailing empties dropped.

    The empty line yields one empty field, as ``String.split`` does. A line made
    only of delimiters also yields one empty field here (``String.split`` gives
    none); either way it has fewer fields than any layout needs.
    """
    kept = F.regexp_replace(line, _trailing_delimiters(delimiter), "")
    return F.split(kept, _split_pattern(delimiter), -1)


def _split_pattern(delimiter: str) -> str:
    # A delimiter without regex metacharacters is passed as is, which lets a
    # single-character delimiter take String.split's fast path.
    if any(c in ".$|()[]{}^?*+\\" for c in delimiter):
        return "\\Q" + delimiter + "\\E"
    return delimiter


def int32(text: Column) -> Column:
    """``text`` as INT when it is an optional sign plus digits within 32 bits, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def epoch_seconds(text: Column) -> Column:
    """``text`` as a UTC timestamp when it is only digits, else NULL.

    Values past MAX_EPOCH_SECONDS, which no timestamp can hold, read as NULL.
    """
    seconds = F.when(text.rlike(DIGITS_TEXT), text.try_cast("bigint"))
    return F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """The instant at which the UTC day of ``ts`` begins."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 86400) * 86400)
