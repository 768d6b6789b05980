"""Hand-computed cases of the second looks at scored lines; all rows are made up for the test."""

import datetime as dt

import pytest

from builders import raw_rows, write_root
from peerscope.plans import analysis, upkeep


def test_variance_is_scored_again_among_peers_of_the_same_place(spark, scratch):
    rows = [dict(npi=f"10000000{i:02d}", alw="100.00", pos="O") for i in range(20)]
    rows += [dict(npi=f"10000001{i:02d}", alw="200.00", pos="F") for i in range(20)]
    rows += [dict(npi="1000000300", alw="200.00", pos=None)]
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, rows))
    found = {(r.place_of_srvc, r.pooled_risk_points, r.place_peer_avg_allowed_amt, r.place_peer_row_count,
              r.place_risk_points) for r in analysis.place_aware_variance(spark, root).collect()}
    # The pooled mean is 6200 / 41 = 151.2, so 200 lies 32% above it.
    assert found == {("O", 0, 100.0, 20, 0), ("F", 20, 200.0, 20, 0), (None, 20, None, 0, 0)}


def test_excess_is_measured_from_the_unrounded_peer_mean(spark, scratch):
    rows = [dict(npi=f"10000000{i:02d}", alw="100.00", srv="1") for i in range(19)]
    rows += [dict(npi="1000000099", alw="300.00", srv="10"), dict(npi="1000000099", alw=None, srv="5"),
             dict(npi="1000000099", code="G0002", alw="7.00", srv="2")]
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, rows))
    row, = analysis.excess_allowed_by_provider(spark, root).collect()
    assert (row.rndrg_npi, row.flagged_lines) == ("1000000099", 1)
    assert row.excess_allowed_usd == pytest.approx((300 - 2200 / 20) * 10)
    assert row.total_allowed_usd == pytest.approx(300 * 10 + 7 * 2)


def test_a_correction_removes_a_flag_and_leaves_the_others(spark, scratch):
    rows = [dict(npi=f"10000000{i:02d}", sub="100.00", file="landing/a.csv") for i in range(12)]
    rows += [dict(npi="1000000050", sub="900.00", file="landing/a.csv"),
             dict(npi="1000000050", sub="100.00", file="landing/b.csv"),
             dict(npi="1000000060", sub="900.00", pos=None, file="landing/a.csv")]
    files = spark.createDataFrame([("landing/a.csv", dt.datetime(2026, 1, 2)), ("landing/b.csv", dt.datetime(2026, 1, 3))],
                                  "file_path string, received_at timestamp")
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, rows), landing_files=files)
    found = {tuple(r)[0:1] + tuple(r)[2:] for r in upkeep.correction_rescore(spark, root).collect()}
    assert found == {("1000000050", "O", 2, 1, 1, 0, "removed"), ("1000000060", None, 1, 1, 1, 1, "kept")}
