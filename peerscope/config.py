"""Rule thresholds and fixed code lists, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

# Scope used when a caller names none: Florida and Georgia.
DEFAULT_SCOPE = "FL, GA"

# Office and outpatient visit codes for established patients, levels 1 to 5.
EM_CODES = ("99211", "99212", "99213", "99214", "99215")
# The level-5 visit code.
EM_TOP_CODE = "99215"


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the three risk rules.

    markup: a line is flagged when its submitted/allowed ratio is strictly above
    ``markup_factor`` times the peer baseline and its peer group has at least
    ``markup_min_peers`` lines.
    upcoding: a provider is flagged when strictly more than ``upcoding_share`` of at least
    ``upcoding_min_volume`` visit services are level 5.
    variance: a line's allowed amount scores ``variance_high_points`` at or above
    ``variance_high`` relative excess over its peer mean, ``variance_mid_points`` at or
    above ``variance_mid``, in groups of at least ``variance_min_peers`` lines.
    """

    markup_factor: float = 1.20
    markup_min_peers: int = 10
    markup_points: int = 35
    upcoding_share: float = 0.50
    upcoding_min_volume: float = 50.0
    upcoding_points: int = 30
    variance_min_peers: int = 20
    variance_high: float = 0.40
    variance_mid: float = 0.25
    variance_high_points: int = 40
    variance_mid_points: int = 20
    # Memo risk tiers (our own cut-offs): HIGH when the ratio is above this multiple of
    # the baseline, MEDIUM for any other flagged line.
    tier_high_factor: float = 1.40
