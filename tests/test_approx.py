"""Approximate aggregates against exact brute-force answers over the sf0.01 lines."""

import math
from collections import defaultdict

from peerscope.operators import profiling as pf
from peerscope.plans.core import ScopeModel
from pyspark.sql import functions as F


def test_markup_quantiles_lie_within_the_rank_band(spark, sf001):
    m = ScopeModel(spark, sf001)
    got = {(r.rndrg_prvdr_type, r.hcpcs_cd): r
           for r in pf.approx_markup_quantiles(m.lines, m.providers).collect()}
    eligible = (m.lines.drop("rndrg_prvdr_type").where(F.col("avg_srvc_smtd_chrg").isNotNull()
                              & (F.col("avg_medcr_alwd_amt") > 0))
                .join(m.providers.select("rndrg_npi", "rndrg_prvdr_type"), "rndrg_npi")
                .where(F.col("rndrg_prvdr_type").isNotNull())
                .select("rndrg_prvdr_type", "hcpcs_cd",
                        (F.col("avg_srvc_smtd_chrg") / F.col("avg_medcr_alwd_amt")).alias("r")))
    groups = defaultdict(list)
    for r in eligible.collect():
        groups[(r.rndrg_prvdr_type, r.hcpcs_cd)].append(r.r)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.line_count == n
        assert row.markup_p50 <= row.markup_p90 <= row.markup_p99
        for q, v in ((0.5, row.markup_p50), (0.9, row.markup_p90), (0.99, row.markup_p99)):
            target = math.ceil(q * n)
            band = math.floor(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= band for k in ranks), (key, q, v)


def test_distinct_provider_estimate_within_tolerance(spark, sf001):
    m = ScopeModel(spark, sf001)
    got = {r.hcpcs_cd: r for r in pf.approx_distinct_providers(m.lines).collect()}
    exact = {r.hcpcs_cd: r for r in m.lines.groupBy("hcpcs_cd").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("rndrg_npi").alias("n")).collect()}
    assert set(got) == set(exact)
    for code, r in exact.items():
        assert got[code].lines == r.lines
        assert abs(got[code].providers_estimate - r.n) <= max(2, 0.05 * r.n)
