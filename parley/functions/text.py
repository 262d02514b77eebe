"""String expressions: white space, name keys, transcript lines, time literals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII space and
# tab-to-carriage-return, the separators U+001C..U+001F, next line, no-break
# space, ogham space, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u001C-\\u001F\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space (no-break spaces included) from both ends."""
    return F.regexp_replace(col_(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_ws(c) -> Column:
    """Replace every run of Unicode white space with one ASCII space."""
    return F.regexp_replace(col_(c), f"{WHITESPACE_CLASS}+", " ")


def is_blank(c) -> Column:
    """True for the empty string or one made only of Unicode white space."""
    return col_(c).rlike(f"^{WHITESPACE_CLASS}*$")


def name_key(c) -> Column:
    """Key a spelling is looked up by: trimmed, inner runs of white space made
    one space, lower-cased. Case and spacing of a name then do not matter."""
    return F.lower(collapse_ws(strip_ws(c)))


def text_key(c) -> Column:
    """Key of a long text for substring tests: lower-cased, white-space runs
    made one space, not trimmed."""
    return F.lower(collapse_ws(c))


def speaker_line_expr(speaker="speakertype", text="text", sep: str = ": ") -> Column:
    """``speaker: text``; NULL when either part is NULL."""
    return F.concat(col_(speaker), F.lit(sep), col_(text))


def ntz(value: datetime | date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: date | str) -> Column:
    if isinstance(value, date):
        value = value.isoformat()
    return F.lit(value).cast("date")
