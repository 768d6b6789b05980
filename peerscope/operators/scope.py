"""State scope: parsing, validation, tags and the guard against mixing scopes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.config import DEFAULT_SCOPE

STATE_CODE = re.compile("[A-Z]{2}")
# The most states one warehouse may hold.
MAX_SCOPE_STATES = 2
# Metadata key under which a load records its scope.
SCOPE_KEY = "state_filters"
# Tag of a warehouse whose scope is not known.
UNKNOWN_SCOPE_TAG = "STATE-UNK"


class ScopeError(ValueError):
    """A requested scope is empty, malformed or conflicts with the recorded one."""


def parse_scope(scope: str | Iterable[str] | None = None,
                max_states: int | None = MAX_SCOPE_STATES) -> tuple[str, ...]:
    """Split on commas, trim, upper-case, drop blanks and keep first occurrences in order.

    Fails when nothing remains, when a code is not exactly two letters, or when more than
    ``max_states`` codes remain.
    """
    if scope is None:
        scope = DEFAULT_SCOPE
    items = scope.split(",") if isinstance(scope, str) else list(scope)
    codes: list[str] = []
    for item in items:
        code = str(item).strip(" ").upper()
        if code and code not in codes:
            codes.append(code)
    if not codes:
        raise ScopeError("the scope names no state")
    bad = [c for c in codes if not STATE_CODE.fullmatch(c)]
    if bad:
        raise ScopeError(f"not a two-letter state code: {', '.join(bad)}")
    if max_states is not None and len(codes) > max_states:
        raise ScopeError(f"at most {max_states} states per warehouse, got {len(codes)}")
    return tuple(codes)


def requested_text(codes: tuple[str, ...]) -> str:
    return ",".join(codes)


def scope_tag(codes: tuple[str, ...] | None) -> str:
    return "-".join(codes) if codes else UNKNOWN_SCOPE_TAG


def scope_guard(metadata: DataFrame, scope: str | Iterable[str] | None = None) -> DataFrame:
    """One row: requested scope, the scope recorded in ``metadata``, whether a write is
    allowed (nothing recorded, or exactly the same text) and the scope tag."""
    codes = parse_scope(scope)
    requested = requested_text(codes)
    recorded = metadata.agg(
        F.max(F.when(F.col("key") == F.lit(SCOPE_KEY), F.col("value"))).alias("recorded_scope"))
    return recorded.select(
        F.lit(requested).alias("requested_scope"),
        F.col("recorded_scope"),
        (F.col("recorded_scope").isNull() | (F.col("recorded_scope") == F.lit(requested)))
        .alias("allowed"),
        F.lit(scope_tag(codes)).alias("scope_tag"),
    )
