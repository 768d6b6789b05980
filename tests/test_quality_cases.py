"""Audit checks on warehouses damaged on purpose by the tests."""

from builders import raw_rows
from peerscope.operators import benchmarks as bm
from peerscope.operators import quality as q
from peerscope.operators import rules, star
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import resolve_headers
from pyspark.sql import functions as F


def warehouse(spark, rows, providers=None):
    lines = standardize(resolve_headers(raw_rows(spark, rows), "t"), ("FL", "GA"))
    dim = star.dim_providers(lines) if providers is None else providers(lines)
    return q.Warehouse(star.fact_services(lines), dim, star.dim_procedures(lines),
                       star.dim_geography(lines), bm.benchmarks_by_provider(lines, dim))


def test_orphans_and_their_percentage(spark):
    rows = [dict(npi=f"100000000{i}") for i in range(4)]
    w = warehouse(spark, rows, lambda lines: star.dim_providers(lines)
                  .where(F.col("rndrg_npi") != "1000000003"))
    r = q.join_integrity(w).first()
    assert (r.total_facts, r.orphan_facts, r.orphan_pct, r.has_orphans) == (4, 1, 25.0, True)
    assert q.orphan_facts(w).count() == 1
    empty = q.Warehouse(w.facts.limit(0), w.providers, w.procedures, w.geography, w.benchmarks)
    r = q.join_integrity(empty).first()
    assert (r.total_facts, r.orphan_facts, r.orphan_pct) == (0, 0, 0.0)


def test_removed_benchmark_fails_the_fairness_verdict(spark):
    rows = [dict(npi=f"10000000{i:02d}", sub="200.50", alw="100.25") for i in range(9)]
    rows.append(dict(npi="1000000099", sub="401.00", alw="100.25"))
    w = warehouse(spark, rows)
    scored = rules.markup_flags(w.facts, w.providers, w.benchmarks)
    assert scored.count() == 1
    assert q.fairness_verdict(w).first().passed is True
    damaged = q.Warehouse(w.facts, w.providers, w.procedures, w.geography, w.benchmarks.limit(0))
    cov = q.peer_coverage(damaged).first()
    assert (cov.eligible, cov.matched, cov.unmatched, cov.coverage_pct) == (10, 0, 10, 0.0)
    v = q.fairness_verdict(damaged, anomalies=scored).first()
    assert (v.anomalies_without_benchmark, v.unmatched, v.passed) == (1, 10, False)


def test_constraint_audit_counts_duplicates_and_foreign_keys(spark):
    w = warehouse(spark, [dict(npi="1000000001"), dict(npi="1000000002", zip="33101")])
    dup = w.providers.unionByName(w.providers.where(F.col("rndrg_npi") == "1000000001"))
    damaged = q.Warehouse(w.facts, dup, w.procedures, w.geography.limit(1), w.benchmarks)
    malformed = spark.createDataFrame([("t", "tot_benes", 2, 2, 1)],
                                      "source_table string, column_name string, total_rows long, "
                                      "nonblank long, malformed long")
    got = {r.constraint_name: r.violations for r in q.constraint_audit(damaged, malformed).collect()}
    assert got["providers_pk_duplicate"] == 1
    assert got["fact_fk_geography"] == 1
    assert got["fact_fk_provider"] == 0
    assert got["numeric_tot_benes"] == 1
    assert len(got) == 12


def test_diagnostics_isolate_a_failing_check(spark):
    from peerscope.plans.audit import run_diagnostics
    w = warehouse(spark, [dict(npi="1000000001"), dict(npi="1000000002")])
    # A benchmark table without its key columns: the checks that read it cannot run.
    broken = q.Warehouse(w.facts, w.providers, w.procedures, w.geography,
                         w.benchmarks.select("peer_row_count"))
    rows = run_diagnostics(spark, broken).collect()
    by_check = {}
    for r in rows:
        by_check.setdefault(r.check, []).append(r)
    assert [(r.subject, r.status) for r in by_check["peer_coverage"]] == [("*", "ERROR")]
    assert [(r.subject, r.status) for r in by_check["fairness"]] == [("*", "ERROR")]
    assert {r.subject for r in by_check["table_rows"]} == {
        "fact_provider_services", "dim_providers", "dim_procedures", "dim_geography",
        "dim_benchmarks"}
    integrity = {r.subject: (r.value, r.status) for r in by_check["join_integrity"]}
    assert integrity == {"total_facts": ("2", "OK"), "orphan_facts": ("0", "OK"),
                         "orphan_pct": ("0.00", "OK")}
