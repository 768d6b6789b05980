"""Warehouse jobs: scoped load, reload with insert-if-absent dimensions, append, derived refresh.

A load standardizes the extracts once into a staging table of the run, then builds every
warehouse table from that staged copy, so the raw extracts are scanned once and every
later step reads pruned Parquet columns.  Row counts are taken with observations on the
writes, not with extra passes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerscope.config import RuleConfig
from peerscope.operators import benchmarks as bm
from peerscope.operators import legacy, quality, star
from peerscope.operators.scope import ScopeError, SCOPE_KEY, parse_scope, requested_text
from peerscope.operators.scope import scope_guard as guard_frame
from peerscope.operators.scope import scope_tag
from peerscope.operators.standardize import standardize
from peerscope.plans.core import ScopeModel
from peerscope.session import new_run_id, new_work_folder
from peerscope.sources import warehouse_store as store
from peerscope.sources.extracts import read_resolved_extracts, read_table

STAGE = "standardized_lines"


@dataclass
class LoadResult:
    run_id: str
    facts: DataFrame
    stats: dict[str, int]
    recorded_scope: str | None


def check_scope(metadata: DataFrame | None, scope) -> tuple[tuple[str, ...], str | None]:
    """Validate the scope and compare it with the recorded one before anything is written."""
    codes = parse_scope(scope)
    if metadata is None:
        return codes, None
    row = guard_frame(metadata, codes).first()
    if not row.allowed:
        raise ScopeError(f"target holds scope {row.recorded_scope!r}, "
                         f"refusing to load {row.requested_scope!r}")
    return codes, row.recorded_scope


def load_warehouse(spark: SparkSession, root: str, target: str, scope=None,
                   strict: bool = False, stored_providers: DataFrame | None = None,
                   stored_metadata: DataFrame | None = None,
                   computed_at: dt.datetime | None = None,
                   resolved: DataFrame | None = None) -> LoadResult:
    """Load the extracts under ``root``, or the ``resolved`` rows, into the warehouse folder ``target``.

    With ``stored_providers`` (or a previous run in ``target``) dimensions are merged
    insert-if-absent: stored rows keep their attributes and new keys are added.  Facts and
    benchmarks are always replaced.  Returns the written facts and the load counts.
    """
    turn, previous = store.next_turn(spark, target), store.latest_run(spark, target)
    metadata = stored_metadata if stored_metadata is not None else \
        store.current_metadata(spark, target)
    codes, recorded = check_scope(metadata, scope)
    old = store.read_warehouse(spark, target, previous) if previous else None
    if stored_providers is None and old is not None:
        stored_providers = old.providers
    run_id = new_run_id()

    read_obs, kept_obs = Observation("rows_read"), Observation("rows_extracted")
    resolved = read_resolved_extracts(spark, root) if resolved is None else resolved
    resolved = resolved.observe(read_obs, F.count(F.lit(1)).alias("n"))
    lines_out = standardize(resolved, codes, strict).observe(
        kept_obs, F.count(F.lit(1)).alias("n"))
    lines = store.write_table(lines_out, target, run_id, STAGE)

    providers = star.dim_providers(lines)
    procedures = star.dim_procedures(lines)
    geography = star.dim_geography(lines)
    if stored_providers is not None:
        providers = star.merge_insert_if_absent(stored_providers.select(*star.PROVIDER_COLUMNS),
                                                providers)
    if old is not None:
        procedures = star.merge_insert_if_absent(old.procedures, procedures, star.HCPCS)
        geography = star.merge_insert_if_absent(old.geography, geography, star.ZIP)
    providers = store.write_table(providers, target, run_id, "dim_providers")
    procedures = store.write_table(procedures, target, run_id, "dim_procedures")
    geography = store.write_table(geography, target, run_id, "dim_geography")
    facts = store.write_table(star.fact_services(lines), target, run_id, "fact_provider_services")
    when = F.lit(computed_at).cast("timestamp") if computed_at else F.current_timestamp()
    sums = store.write_table(bm.peer_sums(facts, providers), target, run_id, store.SUMS)
    benchmarks = store.write_table(bm.stamp_benchmarks(bm.measures_of(sums), when), target, run_id, store.BENCHMARKS)
    store.write_table(loaded_files(lines), target, run_id, store.LOADED_FILES)

    stats = {
        "rows_read": int(read_obs.get["n"]),
        "rows_extracted": int(kept_obs.get["n"]),
        "providers": providers.count(),
        "procedures": procedures.count(),
        "geographies": geography.count(),
        "facts": int(kept_obs.get["n"]),
        "benchmark_groups": benchmarks.count(),
    }
    entries = {SCOPE_KEY: requested_text(codes), "scope_tag": scope_tag(codes),
               "run_id": run_id, **{k: str(v) for k, v in stats.items()}}
    store.take_turn(spark, turn)
    store.write_metadata(spark, target, run_id, entries)
    return LoadResult(run_id, facts, stats, recorded)


def loaded_files(lines: DataFrame) -> DataFrame:
    """The delivered files that ``lines`` come from."""
    return lines.select("src_file").distinct()


def append_deliveries(spark: SparkSession, target: str, resolved: DataFrame, scope=None,
                      computed_at: dt.datetime | None = None) -> DataFrame:
    """Add the lines of deliveries that the warehouse ``target`` does not hold yet.

    Only the new lines are read and written: they become a part of their own of the fact table,
    new keys a part of each dimension, and the benchmarks are worked out from the stored sums
    of all parts.  Returns the benchmarks, with the eligible lines that were added to each group.
    Lines of files that are stored already are skipped, so a repeated append changes nothing.
    """
    turn, run = store.next_turn(spark, target), store.latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no finished load under {target}")
    metadata = store.current_metadata(spark, target)
    codes, _ = check_scope(metadata, scope)
    base, new = store.base_run(spark, target, run), new_run_id()
    known = store.read_parts(spark, target, base, store.LOADED_FILES)
    lines = store.write_table(standardize(resolved.join(known, "src_file", "left_anti"), codes), target, new, STAGE)
    if lines.isEmpty():
        return store.read_warehouse(spark, target, run).benchmarks.withColumn("added_lines", F.lit(0).cast("long"))

    old = store.read_warehouse(spark, target, run)
    for name, stored, fresh, key in (
            ("dim_providers", old.providers, star.dim_providers(lines), star.NPI),
            ("dim_procedures", old.procedures, star.dim_procedures(lines), star.HCPCS),
            ("dim_geography", old.geography, star.dim_geography(lines), star.ZIP)):
        store.write_table(fresh.join(stored.select(key), key, "left_anti").select(*stored.columns), target, new, name)
    # Ids of a part start above all those that Spark gives within one.
    part = len(base.split(","))
    facts = star.fact_services(lines).withColumn("fact_id", F.col("fact_id") + F.lit(part << 53))
    facts = store.write_table(facts, target, new, "fact_provider_services")
    runs = f"{base},{new}"
    added = store.write_table(bm.peer_sums(facts, store.read_parts(spark, target, runs, "dim_providers")),
                              target, new, store.SUMS)
    store.write_table(loaded_files(lines), target, new, store.LOADED_FILES)
    when = F.lit(computed_at).cast("timestamp") if computed_at else F.current_timestamp()
    total = bm.added_sums(store.read_parts(spark, target, runs, store.SUMS))
    benchmarks = store.write_table(bm.stamp_benchmarks(bm.measures_of(total), when), target, new, store.BENCHMARKS)
    entries = {row["key"]: row["value"] for row in metadata.collect()}
    store.take_turn(spark, turn)
    store.write_metadata(spark, target, new, entries | {"run_id": new, store.BASE_RUN: runs})
    return (benchmarks.join(added.select(*bm.PEER_KEY, F.col("n").alias("added_lines")), list(bm.PEER_KEY), "left")
            .select(*benchmarks.columns, F.coalesce("added_lines", F.lit(0)).alias("added_lines")))


def refresh_derived(spark: SparkSession, target: str, config: RuleConfig = RuleConfig(),
                    computed_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the benchmark table from the newest run's facts and providers, and recreate the
    three scoring views over it.

    The new table is a run of its own that shares the other tables, and is recorded last: an
    interrupted refresh leaves the run before it as it was.  A missing benchmark table is rebuilt.
    """
    turn, run = store.next_turn(spark, target), store.latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no finished load under {target}")
    base, new = store.base_run(spark, target, run), new_run_id()
    facts, providers = (store.read_parts(spark, target, base, table)
                        for table in ("fact_provider_services", "dim_providers"))
    when = F.lit(computed_at).cast("timestamp") if computed_at else F.current_timestamp()
    fresh = store.write_table(bm.stamp_benchmarks(bm.benchmarks_by_provider(facts, providers), when),
                              target, new, store.BENCHMARKS)
    entries = {row["key"]: row["value"] for row in store.current_metadata(spark, target).collect()}
    store.take_turn(spark, turn)
    store.write_metadata(spark, target, new, entries | {
        "run_id": new, store.BASE_RUN: base, "benchmark_groups": str(fresh.count())})
    w = store.read_warehouse(spark, target, new)
    for name, view in quality.scoring_views(w, config).items():
        view.createOrReplaceTempView(name)
    return w.benchmarks


# ---- jobs over a data folder ---------------------------------------------------------

def scope_guard(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """The requested scope against the one recorded in ``load_metadata``, with its tag."""
    return guard_frame(read_table(spark, root, "load_metadata"), scope)


def warehouse_load(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Full scoped load into a new warehouse folder; returns the written fact table."""
    codes = parse_scope(scope)
    target = f"{new_work_folder(spark, 'warehouse')}/{scope_tag(codes)}"
    return load_warehouse(spark, root, target, codes).facts


def reload_summary(spark: SparkSession, root: str, target: str, scope=None,
                   stored_providers: DataFrame | None = None,
                   stored_metadata: DataFrame | None = None) -> DataFrame:
    """Reload into ``target`` and summarize: recorded scope, providers before, added and
    after, facts written and benchmark groups."""
    if stored_providers is None:
        run = store.latest_run(spark, target)
        stored_providers = store.read_warehouse(spark, target, run).providers if run else None
    before = stored_providers.count() if stored_providers is not None else 0
    result = load_warehouse(spark, root, target, scope, stored_providers=stored_providers,
                            stored_metadata=stored_metadata)
    after = result.stats["providers"]
    row = [(result.recorded_scope, before, after - before, after, result.stats["facts"],
            result.stats["benchmark_groups"])]
    return spark.createDataFrame(row, "recorded_scope string, providers_before bigint, "
                                      "providers_added bigint, providers_after bigint, "
                                      "facts_written bigint, benchmark_groups bigint")


def warehouse_reload(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Reload into a warehouse whose stored providers and metadata are ``prior_providers``
    and ``load_metadata``, writing the new run to a new folder."""
    codes = parse_scope(scope)
    target = f"{new_work_folder(spark, 'warehouse')}/{scope_tag(codes)}"
    return reload_summary(spark, root, target, codes,
                          stored_providers=read_table(spark, root, "prior_providers"),
                          stored_metadata=read_table(spark, root, "load_metadata"))


def delivery_append(spark: SparkSession, root: str, scope: str | None = None,
                    stored_until: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load what was delivered by ``stored_until``, then append the later deliveries."""
    rows, codes = read_resolved_extracts(spark, root), parse_scope(scope)
    target = f"{new_work_folder(spark, 'warehouse')}/{scope_tag(codes)}"
    load_warehouse(spark, root, target, codes, resolved=rows.where(F.col("src_received_at") <= F.lit(stored_until)))
    found = append_deliveries(spark, target, rows, codes)
    return found.select(*bm.BENCHMARK_COLUMNS, "added_lines")


def derived_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load scope FL, GA into a new folder, then rebuild its benchmarks and views."""
    target = f"{new_work_folder(spark, 'warehouse')}/FL-GA"
    load_warehouse(spark, root, target, "FL, GA")
    return refresh_derived(spark, target)


def dimension_merge(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Stored providers merged insert-if-absent with the current lines' providers."""
    incoming = ScopeModel(spark, root, scope, read_once=True).providers
    return star.merge_insert_if_absent(read_table(spark, root, "prior_providers")
                                       .select(*star.PROVIDER_COLUMNS), incoming)


def provider_history(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Stored providers and every later change of their attributes, delivery by delivery."""
    lines = standardize(read_resolved_extracts(spark, root), parse_scope(scope), keep=("src_received_at",))
    arrivals = (star.smallest_tuple([star.NPI, "src_received_at"], star.PROVIDER_ATTRS, lines)
                .withColumnRenamed("src_received_at", "valid_from"))
    stored = read_table(spark, root, "prior_providers").withColumn("valid_from", F.lit(None).cast("timestamp"))
    return star.provider_versions(stored, arrivals)


def legacy_columns(spark: SparkSession, root: str) -> DataFrame:
    """Stored columns still named with legacy identifiers and their canonical names."""
    return legacy.legacy_columns(spark, read_table(spark, root, "warehouse_catalog"))


def load_stats(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Counts a scoped load offers to each table, computed without writing anything."""
    model = ScopeModel(spark, root, scope)
    parts = {
        "rows_read": model.resolved, "rows_extracted": model.lines,
        "providers": model.providers, "procedures": model.procedures,
        "geographies": model.geography, "facts": model.lines,
        "benchmark_groups": model.benchmarks,
    }
    counted = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("k"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[F.max(F.when(F.col("k") == name, F.col("n"))).alias(name)
                         for name in parts])
