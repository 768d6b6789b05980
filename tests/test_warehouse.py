"""Warehouse load, reload, scope refusal and derived refresh on tables built by the tests."""

import os

import pytest

from builders import raw_rows, write_root
from peerscope.operators.benchmarks import BENCHMARK_COLUMNS, benchmarks_by_provider
from peerscope.operators.scope import ScopeError
from peerscope.plans import warehouse as wh
from peerscope.session import new_run_id
from peerscope.sources import warehouse_store as store
from peerscope.sources.extracts import read_resolved_extracts


def providers_of(spark, target):
    return {r.rndrg_npi: r.rndrg_prvdr_last_org_name
            for r in store.read_warehouse(spark, target).providers.collect()}


def test_load_reload_and_refusal(spark, scratch):
    first = write_root(spark, f"{scratch}/first", raw_rows(spark, [
        dict(npi="1000000001", last="Old Name"), dict(npi="1000000002", last="Keep"),
        dict(npi="1000000002", last="Keep", state="NC")]))
    target = f"{scratch}/wh/FL-GA"
    result = wh.load_warehouse(spark, first, target, "FL, GA")
    assert result.facts.count() == 2
    assert result.stats["rows_read"] == 3 and result.stats["facts"] == 2
    fact_keys = {(r.rndrg_npi, r.hcpcs_cd, r.rndrg_prvdr_zip5) for r in result.facts.collect()}
    w = store.read_warehouse(spark, target)
    assert {r.rndrg_npi for r in w.providers.collect()} >= {k[0] for k in fact_keys}

    # The second delivery renames one provider and adds another.
    second = write_root(spark, f"{scratch}/second", raw_rows(spark, [
        dict(npi="1000000001", last="New Name"), dict(npi="1000000003", last="Added")]))
    summary = wh.reload_summary(spark, second, target, "FL,GA").first()
    assert (summary.recorded_scope, summary.providers_before, summary.providers_added,
            summary.providers_after, summary.facts_written) == ("FL,GA", 2, 1, 3, 2)
    assert providers_of(spark, target) == {"1000000001": "Old Name", "1000000002": "Keep",
                                           "1000000003": "Added"}
    again = wh.reload_summary(spark, second, target, "FL,GA").first()
    assert (again.providers_before, again.providers_added, again.providers_after) == (3, 0, 3)
    assert store.read_warehouse(spark, target).facts.count() == 2

    runs_before = store.latest_run(spark, target)
    with pytest.raises(ScopeError):
        wh.load_warehouse(spark, second, target, "GA, FL")
    with pytest.raises(ScopeError):
        wh.load_warehouse(spark, second, target, "NC")
    assert store.latest_run(spark, target) == runs_before


def test_derived_refresh_replaces_benchmarks_and_creates_views(spark, scratch):
    rows = [dict(npi=f"10000000{i:02d}", sub="200.50", alw="100.25") for i in range(9)]
    rows.append(dict(npi="1000000099", sub="401.00", alw="100.25"))
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, rows))
    target = f"{scratch}/wh/FL-GA"
    wh.load_warehouse(spark, root, target, "FL, GA")
    refreshed = wh.refresh_derived(spark, target)
    assert refreshed.count() == 1
    assert spark.table("v_billing_elasticity_anomalies").count() == 1
    assert spark.table("v_provider_peer_benchmark").count() == 10
    assert spark.table("v_em_upcoding_anomalies").count() == 0


def test_failed_load_leaves_no_visible_run(spark, scratch):
    root = write_root(spark, f"{scratch}/bad", raw_rows(spark, [dict(), dict(sub="$5.00")]))
    target = f"{scratch}/wh/FL-GA"
    with pytest.raises(Exception):
        wh.load_warehouse(spark, root, target, "FL, GA", strict=True)
    assert store.latest_run(spark, target) is None
    wh.load_warehouse(spark, root, target, "FL, GA")
    assert store.read_warehouse(spark, target).facts.count() == 2


def test_refresh_is_all_or_nothing_and_rebuilds_a_missing_table(spark, scratch, monkeypatch):
    rows = [dict(npi="1000000001", sub="200.00", alw="100.00"), dict(npi="1000000002", sub="400.00", alw="100.00")]
    target = f"{scratch}/wh/FL-GA"
    first = wh.load_warehouse(spark, write_root(spark, f"{scratch}/root", raw_rows(spark, rows)), target, "FL, GA").run_id

    def interrupted(*args):
        raise OSError("stopped before the run was recorded")

    with monkeypatch.context() as patched:
        patched.setattr(store, "write_metadata", interrupted)
        with pytest.raises(OSError):
            wh.refresh_derived(spark, target)
    assert store.latest_run(spark, target) == first
    assert store.read_warehouse(spark, target).benchmarks.first().peer_avg_submitted_charge == 300

    # A run without a benchmark table of its own.
    store.write_metadata(spark, target, new_run_id(), {store.BASE_RUN: first})
    for _ in range(2):
        row = wh.refresh_derived(spark, target).first()
        assert (row.peer_avg_submitted_charge, row.peer_row_count) == (300, 2)
    assert store.base_run(spark, target, store.latest_run(spark, target)) == first
    assert store.read_warehouse(spark, target).facts.count() == 2


def test_append_equals_a_full_load_and_reads_new_files_only(spark, scratch):
    early = [dict(npi=f"10000000{i:02d}", file="early.csv", spec="Cardiology" if i % 2 else "Surgery") for i in range(6)]
    # The later file calls one provider by another specialty and brings a new provider and code.
    late = [dict(npi="1000000001", file="late.csv", spec="Surgery", sub="333.33"), dict(npi="1000000050", file="late.csv"),
            dict(npi="1000000050", file="late.csv"), dict(npi="1000000051", file="late.csv", code="G0002", zip="00777")]
    first = write_root(spark, f"{scratch}/first", raw_rows(spark, early))
    both = read_resolved_extracts(spark, write_root(spark, f"{scratch}/both", raw_rows(spark, early + late)))
    target = f"{scratch}/wh/FL-GA"
    run = wh.load_warehouse(spark, first, target, "FL, GA").run_id
    with pytest.raises(ScopeError):
        wh.append_deliveries(spark, target, both, "NC")
    # Earlier lines are not read again: the append works without them.
    os.rename(f"{target}/run={run}/{wh.STAGE}.parquet", f"{scratch}/moved")
    added = {(r.rndrg_prvdr_type, r.hcpcs_cd): r.added_lines for r in wh.append_deliveries(spark, target, both, "FL, GA").collect()}
    assert added == {("Cardiology", "G0001"): 3, ("Surgery", "G0001"): 0, ("Cardiology", "G0002"): 1}
    stored = store.read_warehouse(spark, target)
    measures = lambda frame: sorted(map(tuple, frame.select(*BENCHMARK_COLUMNS).collect()))
    assert measures(stored.benchmarks) == measures(benchmarks_by_provider(stored.facts, stored.providers))
    assert [t.count() for t in stored.tables().values()] == [10, 8, 2, 2, 3]
    assert stored.facts.select("fact_id").distinct().count() == 10
    last = store.latest_run(spark, target)
    assert {r.added_lines for r in wh.append_deliveries(spark, target, both, "FL, GA").collect()} == {0}
    assert store.latest_run(spark, target) == last
    # A refresh reads all parts.
    assert measures(wh.refresh_derived(spark, target)) == measures(stored.benchmarks)


def test_only_one_of_two_loads_that_overlap_is_recorded(spark, scratch, monkeypatch):
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, [dict(), dict(state="NC", npi="1000000002")]))
    target, write = f"{scratch}/wh", store.write_table

    def other_load_meanwhile(frame, *where):
        if where[-1] == "dim_geography" and store.latest_run(spark, target) is None:
            with monkeypatch.context() as patched:
                patched.setattr(store, "write_table", write)
                wh.load_warehouse(spark, root, target, "NC")
        return write(frame, *where)

    monkeypatch.setattr(store, "write_table", other_load_meanwhile)
    with pytest.raises(store.ConcurrentLoadError):
        wh.load_warehouse(spark, root, target, "FL")
    assert {r.key: r.value for r in store.current_metadata(spark, target).collect()}["state_filters"] == "NC"


def test_unused_runs_are_those_that_no_kept_run_reads(spark, scratch, monkeypatch):
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, [dict()]))
    target = f"{scratch}/wh"
    first, second = (wh.load_warehouse(spark, root, target, "FL").run_id for _ in range(2))
    wh.refresh_derived(spark, target)  # shares the tables of the second load
    with monkeypatch.context() as patched:
        patched.setattr(store, "take_turn", lambda *turn: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.load_warehouse(spark, root, target, "FL")
    unused = {r.run_id: r.reason for r in store.unused_runs(spark, target).collect()}
    assert unused.pop(first) == "outdated" and list(unused.values()) == ["interrupted"]
    assert {r.run_id for r in store.unused_runs(spark, target, keep=3).collect()} == set(unused)
