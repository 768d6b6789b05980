"""Distributed numbering and top-k against a brute-force order."""

import random

from peerscope.operators.ranking import number_rows
from peerscope.operators.reports import rank_order, ranked_anomalies, top_anomalies
from peerscope.operators.rules import MARKUP_COLUMNS
from pyspark.sql import functions as F

ANOMALY_SCHEMA = ("rndrg_npi string, rndrg_prvdr_last_org_name string, "
                  "rndrg_prvdr_first_name string, rndrg_prvdr_type string, hcpcs_cd string, "
                  "avg_srvc_smtd_chrg double, avg_medcr_alwd_amt double, "
                  "provider_markup_ratio double, peer_group_markup_baseline double, "
                  "peer_group_row_count bigint, elasticity_risk_points int")


def anomalies(spark, n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        npi = f"10{rnd.randint(0, 30):08d}"
        rows.append((npi, "Doe", None, "Cardiology", rnd.choice(["G0001", "G0002", None]),
                     rnd.choice([100.0, 200.0, None]), 50.0, rnd.choice([2.5, 3.0, 4.25]),
                     2.0, 12, 35))
    return spark.createDataFrame(rows, ANOMALY_SCHEMA).repartition(7)


def brute_force(rows):
    def key(r):
        def asc(v):
            return (v is None, v if v is not None else 0)
        return (-r.provider_markup_ratio, asc(r.rndrg_npi), asc(r.hcpcs_cd),
                asc(r.avg_srvc_smtd_chrg), asc(r.avg_medcr_alwd_amt))
    return sorted(rows, key=key)


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(9)
    out = number_rows(df, [F.asc("k"), F.asc("id")], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 5001))
    ordered = sorted(out, key=lambda r: r.n)
    assert [(r.k, r.id) for r in ordered] == sorted((r.k, r.id) for r in out)


def test_ranked_anomalies_match_brute_force(spark):
    df = anomalies(spark, 400)
    ranked = sorted(ranked_anomalies(df).collect(), key=lambda r: r.anomaly_rank)
    want = brute_force(df.collect())
    assert [tuple(r)[1:] for r in ranked] == [tuple(r) for r in want]
    assert [r.anomaly_rank for r in ranked] == list(range(1, 401))


def test_top_anomalies_agree_with_the_ranking(spark):
    df = anomalies(spark, 300, seed=3)
    top = sorted(top_anomalies(df, 10).collect(), key=lambda r: r.anomaly_rank)
    want = brute_force(df.collect())[:10]
    assert [tuple(r[c] for c in MARKUP_COLUMNS) for r in top] == [tuple(r) for r in want]
    assert {r.anomaly_total for r in top} == {10}
    assert top_anomalies(df.limit(3), 10).select("anomaly_total").distinct().first()[0] == 3
    assert top_anomalies(df.limit(0), 10).count() == 0
    assert rank_order()
