"""Text formatting for reports: ratios, money, names, Latin-1 safety and stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a Latin-1 memo font cannot print but that have a close substitute:
# em dash, en dash, right single quote, left and right double quotes.
LATIN1_FROM = "—–’“”"
LATIN1_TO = "--'\"\""


def fixed2(col: Column) -> Column:
    """Exactly two decimals without separators, nearest to the double's value, ties to even."""
    return F.regexp_replace(F.format_number(col, 2), ",", "")


def ratio_text(col: Column) -> Column:
    """A markup ratio as printed: two decimals and an ``x`` suffix (4.0 gives 4.00x)."""
    return F.concat(fixed2(col), F.lit("x"))


def money_text(col: Column) -> Column:
    """Dollars with comma thousands separators and two decimals (1,250.75)."""
    return F.format_number(col, 2)


def count_text(col: Column) -> Column:
    """A count in plain digits."""
    return col.cast("bigint").cast("string")


def grouped_count_text(col: Column) -> Column:
    """A count with comma thousands separators."""
    return F.format_number(col.cast("bigint"), 0)


def full_name(first: Column, last: Column) -> Column:
    """First and last (or organization) name joined by one space, NULL parts left out."""
    return F.nullif(F.concat_ws(" ", first, last), F.lit(""))


def yes_no(col: Column) -> Column:
    return F.when(col, F.lit("Yes")).otherwise(F.lit("No"))


def latin1_safe(col: Column) -> Column:
    """Map dashes and curly quotes, then replace every other code point above U+00FF by '?'."""
    mapped = F.translate(col, LATIN1_FROM, LATIN1_TO)
    return F.regexp_replace(mapped, r"[^\x{0}-\x{FF}]", "?")


def double_text(col: Column) -> Column:
    """A double in shortest round-trip form with at least one decimal (86.9, 1250.0)."""
    plain = col.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(col.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def memo_stamp(run_time: Column) -> Column:
    """Run stamp of a memo id: date, 12-hour clock hour and minute, and AM/PM (2026-03-04-307PM)."""
    return F.date_format(run_time, "yyyy-MM-dd-hmma")


def rank_text(rank: Column) -> Column:
    """Rank padded with zeros to at least two digits, never cut (1 gives 01, 100 gives 100)."""
    return F.format_string("%02d", rank.cast("bigint"))
