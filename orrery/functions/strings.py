"""Column expressions for cleaning text cells, numbers, years and keys.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: str | Column) -> Column:
    """Collapse every white-space run to one space and trim; empty becomes NULL.

    The input appears once in the expression, so nesting stays linear in size.
    """
    return F.nullif(F.trim(F.regexp_replace(col_(c), r"\s+", " ")), F.lit(""))


def cell(c: str | Column) -> Column:
    """A spreadsheet text cell: squished, with blank and dash-only cells as NULL."""
    return F.nullif(F.regexp_replace(F.trim(F.regexp_replace(col_(c), r"\s+", " ")), r"^[-–—]+$", ""), F.lit(""))


def parse_number(c: str | Column) -> Column:
    """Strip thousands separators and percent signs, then parse; bad input is NULL."""
    s = F.regexp_replace(F.trim(col_(c)), r"[,%]", "")
    return s.try_cast("double")


def first_year(c: str | Column) -> Column:
    """First 19xx or 20xx in the text as a long, else NULL."""
    y = F.regexp_extract(col_(c), r"((19|20)\d\d)", 1)
    return F.when(y == "", None).otherwise(y.try_cast("long"))


def round_half_even_long(c: str | Column) -> Column:
    """Parse a number and round it half to even, as a long; NULL if unparseable."""
    return F.bround(F.trim(col_(c)).try_cast("double"), 0).cast("long")


def hash_key(prefix: str, *cols: str | Column) -> Column:
    """prefix + first 12 lower-case hex digits of SHA-256 over the pipe-joined fields.

    NULL fields are written as empty text first, because ``concat_ws`` would
    otherwise skip them and shift the fields.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols]
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 12))


def fixed_decimals(c: str | Column, digits: int = 7) -> Column:
    """A number written with a fixed count of decimals; NULL stays NULL."""
    return F.when(col_(c).isNull(), None).otherwise(F.format_string(f"%.{digits}f", col_(c)))


def letters_digits_key(c: str | Column) -> Column:
    """Lower-cased text keeping only letters of any script and digits; '' for NULL."""
    return F.coalesce(F.regexp_replace(F.lower(col_(c)), r"[^\p{L}\p{N}]", ""), F.lit(""))


def canon_label(c: str | Column) -> Column:
    """Trimmed, lower-cased label with spaces and dashes as underscores."""
    return F.regexp_replace(F.lower(F.trim(col_(c))), r"[\s\-]+", "_")


def norm_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(F.trim(col_(c)))
