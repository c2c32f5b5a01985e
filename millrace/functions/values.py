"""SQL expression builders for parsing string-encoded numbers and checking value quality."""

from __future__ import annotations

from millrace.functions.literals import literal

# A Java floating-point literal without the hexadecimal form. Spark's cast alone would also accept `nan` and `inf`.
_NUMBER_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:NaN|Infinity|(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[fFdD]?)[\x00-\x20]*+\z"


def parse_number(text: str, precision: str = "DOUBLE") -> str:
    """Parse a string as a number, including NaN and infinities. Invalid input yields null."""
    return f"IF({text} RLIKE {literal(_NUMBER_PATTERN)}, try_cast({text} AS {precision}), NULL)"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity, so one test covers both."""
    return f"(abs({number}) < double('Infinity'))"


def finite_or_null(number: str) -> str:
    """Return the number if it is finite, otherwise null."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def is_good_status(status: str) -> str:
    """Check whether a status indicates good quality. A null or empty status counts as good."""
    return f"(coalesce({status}, '') IN ('', 'Good'))"
