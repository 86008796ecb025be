"""Column expressions for text: Unicode white space, number and date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character class of the same set, usable by Java and RE2 engines.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Whole-value number forms; \z, as $ would let a final newline pass.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Accepted date forms, tried in this order: ISO, US month/day/year with one or
# two digit month and day, and day-month-year with an English month abbreviation.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DMY_DATE_PATTERN = r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"
DATE_FORMATS = (
    (ISO_DATE_PATTERN, "yyyy-MM-dd"),
    (US_DATE_PATTERN, "M/d/yyyy"),
    (DMY_DATE_PATTERN, "dd-MMM-yyyy"),
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def has_outer_ws(c: str | Column) -> Column:
    c = col_of(c)
    return c != strip_ws(c)


def parse_long(c: str | Column) -> Column:
    """Text of an optional sign and digits as a long, else null."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_plain_decimal(c: str | Column) -> Column:
    """Text of a plain decimal (no exponent) as a double, else null."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def parse_decimal(c: str | Column) -> Column:
    """Text that is wholly a decimal number (exponent allowed) as a double, else null.

    Spark's own cast is looser (it trims and accepts suffixes such as ``1d``),
    so the whole value is checked first.
    """
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """Text date in one of the accepted forms as a date; anything else is null."""
    c = col_of(c)
    out = None
    for pattern, fmt in DATE_FORMATS:
        parsed = F.try_to_date(c, fmt)
        out = F.when(c.rlike(pattern), parsed) if out is None else out.when(c.rlike(pattern), parsed)
    return out


def name_has_any(name: str, words) -> bool:
    low = name.lower()
    return any(w in low for w in words)
