"""Migration and repair of stored warehouses built by the tests."""

from builders import raw_rows, write_root
from peerscope.operators.quality import scoring_views
from peerscope.plans import upkeep
from peerscope.plans import warehouse as wh
from peerscope.session import new_run_id, new_work_folder
from peerscope.sources import warehouse_store as store


def loaded(spark, scratch):
    rows = [dict(npi=f"10000000{i:02d}") for i in range(11)] + [dict(npi="1000000099", sub="500.00")]
    root = write_root(spark, f"{scratch}/root", raw_rows(spark, rows))
    target = f"{scratch}/warehouse/FL-GA"
    wh.load_warehouse(spark, root, target, "FL, GA")
    return target


def copy_run(spark, source, skip=(), names=None):
    """A warehouse with the tables of ``source`` but for ``skip``, its columns renamed."""
    target, run = new_work_folder(spark, "test-warehouse"), new_run_id()
    for name, frame in store.read_warehouse(spark, source).tables().items():
        if name not in skip:
            store.write_table(frame.withColumnsRenamed(names or {}), target, run, name)
    store.write_metadata(spark, target, run, {"run_id": run, "scope": "FL,GA"})
    return target


def test_migration_renames_once_and_rules_can_read_the_tables(spark, scratch):
    target = copy_run(spark, loaded(spark, scratch), names={"rndrg_npi": "Rndrng_Npi"})
    found = {tuple(r) for r in upkeep.migrate_legacy_names(spark, target).collect()}
    assert found == {("fact_provider_services", "Rndrng_Npi", "Rndrg_Npi", 12, 12, 12),
                     ("dim_providers", "Rndrng_Npi", "Rndrg_Npi", 12, 12, 12)}
    views = scoring_views(store.read_warehouse(spark, target))
    assert [view.count() for view in views.values()] == [1, 0, 12]
    run = store.latest_run(spark, target)
    assert upkeep.migrate_legacy_names(spark, target).count() == 0
    assert store.latest_run(spark, target) == run


def test_repair_creates_missing_tables_and_rebuilds_benchmarks(spark, scratch):
    target = copy_run(spark, loaded(spark, scratch), skip=("dim_benchmarks", "dim_geography"))
    first = {r.object_name: (r.action, r.row_count) for r in upkeep.repair_warehouse(spark, target).collect()}
    assert first == {
        "fact_provider_services": ("kept", 12), "dim_providers": ("kept", 12), "dim_procedures": ("kept", 1),
        "dim_geography": ("created", 0), "dim_benchmarks": ("rebuilt", 1),
        "v_billing_elasticity_anomalies": ("rebuilt", 1), "v_em_upcoding_anomalies": ("rebuilt", 0),
        "v_provider_peer_benchmark": ("rebuilt", 12)}
    again = {r.object_name: (r.action, r.row_count) for r in upkeep.repair_warehouse(spark, target).collect()}
    assert again == first | {"dim_geography": ("kept", 0)}


def test_repair_of_a_warehouse_without_facts_gives_empty_views(spark, scratch):
    target = copy_run(spark, loaded(spark, scratch), skip=("fact_provider_services", "dim_benchmarks"))
    found = {r.object_name: r.row_count for r in upkeep.repair_warehouse(spark, target).collect()}
    assert found["fact_provider_services"] == found["v_provider_peer_benchmark"] == 0
