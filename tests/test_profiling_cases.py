"""Data-profiling and risk summaries of small tables, computed by hand."""

import datetime as dt

from builders import raw_rows
from peerscope.operators import profiling
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import resolve_headers

EARLY, LATE = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)


def lines(spark, rows):
    return standardize(resolve_headers(raw_rows(spark, rows), "t"), ("FL", "GA"))


def landed(spark):
    return spark.createDataFrame([("a.csv", EARLY), ("b.csv", LATE)], "file_path string, received_at timestamp")


def test_repeated_and_conflicting_lines(spark):
    found = lines(spark, [dict(), dict(), dict(cred=None), dict(npi="1000000002", cred=None), dict(npi="1000000002", cred=" ")])
    copies = {(r.rndrg_npi, r.copies) for r in profiling.duplicate_lines(found).collect()}
    assert copies == {("1000000001", 2), ("1000000002", 2)}
    conflicts = profiling.conflicting_provider_attributes(found).collect()
    assert [tuple(r) for r in conflicts] == [("1000000001", 2, 3, 1)]


def test_deliveries_of_one_service(spark):
    found = lines(spark, [dict(file="a.csv", sub="100"), dict(file="b.csv", sub="150"), dict(file="b.csv", sub="250"),
                          dict(code="G0002", file="a.csv")])
    resent = profiling.resent_lines(found, landed(spark)).collect()
    assert [tuple(r) for r in resent] == [("1000000001", "G0001", "O", 2, 3, "b.csv", LATE)]
    trend = profiling.provider_markup_trend(found, landed(spark)).where("hcpcs_cd = 'G0001'").orderBy("delivery_seq")
    assert [(r.src_file, r.lines, r.mean_markup_ratio, r.markup_change) for r in trend.collect()] == [
        ("a.csv", 1, 2.0, None), ("b.csv", 2, 4.0, 2.0)]


def test_changes_between_benchmarks(spark):
    columns = "rndrg_prvdr_type string, hcpcs_cd string, peer_avg_markup_ratio double, peer_row_count long"
    stored = spark.createDataFrame([("X", "1", 2.0, 5), ("X", "2", 2.0, 5), ("X", "3", 2.0, 5)], columns)
    fresh = spark.createDataFrame([("X", "1", 2.0, 5), ("X", "2", 2.5, 5), ("X", "4", 2.0, 5)], columns)
    found = {r.hcpcs_cd: (r.status, r.markup_change) for r in profiling.benchmark_drift(stored, fresh).collect()}
    assert found == {"1": ("same", 0.0), "2": ("changed", 0.5), "3": ("dropped", None), "4": ("new", None)}
    missing = profiling.without_stored_benchmark(fresh, stored).collect()
    assert [r.hcpcs_cd for r in missing] == ["4"]


def test_peer_groups_by_size(spark):
    groups = spark.createDataFrame([(n,) for n in (1, 9, 10, 19, 20, 300)], "peer_row_count long")
    assert [tuple(r) for r in profiling.peer_group_size_buckets(groups).collect()] == [
        ("under_10", 2, 10), ("10_to_19", 2, 29), ("20_plus", 2, 320)]


def test_rules_side_by_side(spark):
    scored = spark.createDataFrame(
        [("1", "X", "FL", True, 40), ("1", "X", "FL", False, 20), ("2", "X", "GA", False, 0), ("3", None, "GA", True, 0)],
        "rndrg_npi string, rndrg_prvdr_type string, rndrg_prvdr_state_abrvtn string, markup_hit boolean, variance_points int")
    upcoding = spark.createDataFrame([("2", "X")], "rndrg_npi string, rndrg_prvdr_type string")
    providers = spark.createDataFrame(
        [(n, "L", "F", "MD", "X") for n in "1234"], "rndrg_npi string, rndrg_prvdr_last_org_name string, "
        "rndrg_prvdr_first_name string, rndrg_prvdr_crdntl string, rndrg_prvdr_type string")
    profile = {r.rndrg_npi: tuple(r)[4:] for r in profiling.provider_risk_profile(scored, upcoding, providers).collect()}
    assert {n: (p[0], p[1] > 0, *p[2:]) for n, p in profile.items()} == {
        "1": (1, False, 1, 1, 2), "2": (0, True, 0, 0, 1), "3": (1, False, 0, 0, 1)}
    specialties = {r[0]: tuple(r)[1:6] for r in profiling.specialty_risk_summary(scored, upcoding).collect()}
    assert specialties == {"X": (2, 3, 1, 1, 2), None: (1, 1, 1, 0, 0)}
    states = {r[0]: tuple(r)[1:] for r in profiling.state_risk_summary(scored).collect()}
    assert states == {"FL": (2, 1, 1, 1, 1), "GA": (2, 2, 1, 0, 0)}
