"""Text expressions: normalisation, title case, keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after any character that is neither a letter nor a digit.
_WORD_START_SPLIT = r"(?<=[^\p{L}\p{N}])"
# White space of any kind: control blanks, separators and Unicode spaces.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
# Leading and trailing white space (trim() only removes spaces).
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove spaces at both ends (not tabs), as a SQL ``TRIM`` does."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove every kind of white space at both ends, tabs and newlines included."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def title_case(c: Column | str) -> Column:
    """Lower-case, then capitalise the first letter of each word.

    A word starts at the beginning of the value or after any character that is
    neither a letter nor a digit, Unicode-aware: ``guinea-BISSAU`` gives
    ``Guinea-Bissau`` and ``côte d'ivoire`` gives ``Côte D'Ivoire``.
    """
    pieces = F.split(F.lower(_col(c)), _WORD_START_SPLIT)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(capitalised, ""))


def route_key(origin: Column | str, destination: Column | str) -> Column:
    """``ORIGIN-DEST``; NULL when either end is NULL."""
    return F.concat(_col(origin), F.lit("-"), _col(destination))


def airline_from_callsign(callsign: Column | str) -> Column:
    """The first two characters of a callsign, ``XX`` when it is shorter."""
    c = _col(callsign)
    return F.when(F.length(c) >= 2, F.substring(c, 1, 2)).otherwise(F.lit("XX"))


def _short_decimal(x: Column) -> Column:
    """Two-decimal rounding printed in its shortest form (``19.1``, ``72.87``).

    Rounds ``x * 100`` to the nearest integer (ties to even), which follows the
    binary value of the double: 74.305 is stored slightly above the half and
    gives 74.31, 2.675 slightly below and gives 2.67.
    """
    return (F.rint(x * 100.0) / 100.0).cast("string")


def position_label(latitude: Column | str, longitude: Column | str) -> Column:
    """``"lat,lon"`` with each coordinate rounded to two decimals."""
    return F.concat(_short_decimal(_col(latitude)), F.lit(","), _short_decimal(_col(longitude)))
