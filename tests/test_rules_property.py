"""The markup and variance rules against a brute-force evaluation of generated groups."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import raw_rows
from peerscope.operators import benchmarks as bm
from peerscope.operators import rules, star
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import resolve_headers

AMOUNT = st.one_of(st.none(), st.sampled_from(["0", "-5.00"]),
                   st.decimals(min_value=1, max_value=900, places=2).map(str))
LINE = st.fixed_dictionaries({
    "npi": st.sampled_from([f"10000000{i:02d}" for i in range(12)]),
    "code": st.sampled_from(["G0001", "G0002"]),
    "sub": AMOUNT, "alw": AMOUNT, "pay": AMOUNT,
})


def exact(x):
    return Decimal(repr(x)).quantize(Decimal("1e-10"), ROUND_HALF_UP)


def half_up(x, places):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def mean(values):
    return float(sum(exact(v) for v in values)) / len(values)


def brute_force(lines):
    parsed = [dict(npi=r["npi"], code=r["code"],
                   sub=None if r["sub"] is None else float(r["sub"]),
                   alw=None if r["alw"] is None else float(r["alw"]),
                   pay=None if r["pay"] is None else float(r["pay"])) for r in lines]
    groups = {}
    for r in parsed:
        if r["sub"] is not None and r["alw"] is not None and r["alw"] > 0:
            groups.setdefault(r["code"], []).append(r["sub"] / r["alw"])
    markup = Counter()
    for r in parsed:
        ratios = groups.get(r["code"])
        if not ratios or r["sub"] is None or r["alw"] is None or r["alw"] <= 0:
            continue
        baseline = half_up(mean(ratios), 6)
        ratio = r["sub"] / r["alw"]
        if len(ratios) >= 10 and ratio > baseline * 1.2:
            markup[(r["npi"], r["code"], half_up(ratio, 2), half_up(baseline, 2))] += 1
    peers = {}
    for r in parsed:
        if r["alw"] is not None and r["pay"] is not None:
            peers.setdefault(r["code"], []).append(r["alw"])
    points = Counter()
    for r in parsed:
        if r["code"] not in peers:
            continue
        m, n = mean(peers[r["code"]]), len(peers[r["code"]])
        p = 0
        if r["alw"] is not None and n >= 20 and m > 0:
            v = (r["alw"] - m) / m
            p = 40 if v >= 0.40 else 20 if v >= 0.25 else 0
        points[(r["npi"], r["code"], p)] += 1
    return markup, points


@settings(max_examples=12, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=45))
def test_rules_match_brute_force(spark, lines):
    rows = [dict(npi=r["npi"], code=r["code"], sub=r["sub"], alw=r["alw"], pay=r["pay"],
                 srv="1") for r in lines]
    std = standardize(resolve_headers(raw_rows(spark, rows), "t"), ("FL", "GA"))
    providers = star.dim_providers(std)
    flags = rules.markup_flags(std, providers, bm.benchmarks_by_provider(std, providers))
    variance = rules.peer_variance(std, providers, star.dim_procedures(std),
                                   bm.peer_stats(std, providers))
    got_markup = Counter((r.rndrg_npi, r.hcpcs_cd, r.provider_markup_ratio,
                          r.peer_group_markup_baseline) for r in flags.collect())
    got_points = Counter((r.rndrg_npi, r.hcpcs_cd, r.benchmark_variance_risk_points)
                         for r in variance.collect())
    want_markup, want_points = brute_force(lines)
    assert got_markup == want_markup
    assert got_points == want_points
