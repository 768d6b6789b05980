"""Column expressions that clean raw extract strings.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional minus sign, digits with at most one decimal point and digits on at
# least one side of it.  No exponent, currency sign, NaN or Infinity.
DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A whole count: optional minus sign, then digits only.
INTEGER_PATTERN = r"^-?[0-9]+$"


def clean_text(col: Column | str) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def clean_state(col: Column | str) -> Column:
    """Clean as text, then upper-case (states only; no other column changes case)."""
    return F.upper(clean_text(col))


def numeric_text(col: Column | str) -> Column:
    """Trim spaces and delete thousands separators; blank becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.replace(F.trim(c), F.lit(","), F.lit("")), F.lit(""))


def well_formed(text: Column, kind: str) -> Column:
    """``text`` matches ``DECIMAL_PATTERN`` (or ``INTEGER_PATTERN`` for 'int').

    Evaluated without a regular expression: the text may hold only digits, the minus sign
    and (for decimals) the point, and must then parse as a number.  Within that alphabet a
    string parses exactly when it has the pattern's shape (one leading minus, one point,
    a digit on some side of it), and this form is about twice as fast per value.  A count
    too large for its type is not well formed either.
    """
    allowed = "0123456789-" if kind == "int" else "0123456789.-"
    return (F.translate(text, allowed, "") == F.lit("")) & text.try_cast(kind).isNotNull()


def is_blank(col: Column | str) -> Column:
    """True when the raw value is NULL or only spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_malformed(col: Column | str, kind: str) -> Column:
    """True when a non-blank value does not parse as ``kind`` ('int' or 'double')."""
    text = numeric_text(col)
    return F.coalesce(text.isNotNull() & ~well_formed(text, kind), F.lit(False))


def parse_number(col: Column | str, kind: str, strict: bool = False, name: str = "") -> Column:
    """Parse a cleaned numeric string to ``kind``.

    Lenient mode turns a malformed value into NULL; strict mode fails the job with an
    error naming the column and the offending value.
    """
    text = numeric_text(col)
    ok = well_formed(text, kind)
    parsed = F.when(ok, text.try_cast(kind))
    if not strict:
        return parsed
    message = F.concat(F.lit(f"malformed {kind} in {name or 'numeric column'}: "), text)
    return F.when(text.isNotNull() & ~ok, F.raise_error(message)).otherwise(parsed)
