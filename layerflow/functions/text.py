"""Text cleaning expressions.

White space follows Python's ``str.isspace`` for the characters that matter
here, so that values typed by people (run parameters, city names) are judged
the same way in every job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters: U+0009 to U+000D, U+001C to U+001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "[\\u0009-\\u000d\\u001c-\\u001f\\u0020\\u0085\\u00a0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
BLANK_PATTERN = "\\A" + WHITESPACE_CLASS + "*\\z"
EDGE_SPACE_PATTERN = "\\A" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the text is empty or white space only; null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def sanitize_string(c) -> Column:
    """White-space-only text and the exact text 'None' become ''; all else is kept.

    Null stays null and nothing is trimmed, so ' None' and ' a ' are unchanged.
    """
    c = _col(c)
    return F.when(is_blank(c) | (c == F.lit("None")), F.lit("")).otherwise(c)


def strip_space(c) -> Column:
    """Remove white space (the 29 characters) at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def normalize_name(c) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_space(c), WHITESPACE_CLASS + "+", " "))


def ascii_digits(c) -> Column:
    """Keep only the ASCII digits 0-9; null stays null."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def digits_as_int(c) -> Column:
    """Integer value of text that is, after trimming white space, only ASCII digits; else null."""
    s = strip_space(c)
    return F.when(s.rlike("\\A[0-9]+\\z"), s.try_cast("int"))


def website_host(c) -> Column:
    """Lower-case host of an http(s) URL without one leading 'www.'; null otherwise."""
    s = strip_space(c)
    host = F.lower(F.regexp_extract(s, "(?i)\\Ahttps?://([^/?#:]*)", 1))
    host = F.regexp_replace(host, "\\Awww\\.", "")
    return F.when(s.rlike("(?i)\\Ahttps?://") & (host != F.lit("")), host)
