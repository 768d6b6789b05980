"""Upkeep of stored warehouses: late corrections, legacy column names and missing tables.

Each job writes what it changes under a new run and records the run last, so readers see
either the state before or the complete new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.config import RuleConfig
from peerscope.operators import benchmarks as bm
from peerscope.operators import quality, reviews, rules, star
from peerscope.operators.legacy import LEGACY_TO_CANONICAL, rename_legacy
from peerscope.operators.scope import SCOPE_KEY, requested_text
from peerscope.plans.core import ScopeModel
from peerscope.plans.warehouse import refresh_derived
from peerscope.session import new_run_id, new_work_folder, path_exists
from peerscope.sources import warehouse_store as store
from peerscope.sources.extracts import read_table

# Columns of the tables that a repair creates empty.
TABLE_SCHEMAS = {
    "fact_provider_services": "fact_id bigint, rndrg_npi string, hcpcs_cd string, rndrg_prvdr_zip5 string, "
                              "place_of_srvc string, tot_benes int, tot_srvcs double, avg_srvc_smtd_chrg double, "
                              "avg_medcr_alwd_amt double, avg_medcr_pymt_amt double",
    "dim_providers": ", ".join(f"{c} string" for c in star.PROVIDER_COLUMNS),
    "dim_procedures": "hcpcs_cd string, hcpcs_desc string",
    "dim_geography": "rndrg_prvdr_zip5 string, rndrg_prvdr_state_abrvtn string",
}


def correction_rescore(spark: SparkSession, root: str, scope: str | None = None,
                       config: RuleConfig = RuleConfig()) -> DataFrame:
    """Replace re-sent lines by their latest delivery, rebuild the warehouse tables from the
    current lines, and report the markup flags that this removes, keeps or adds.

    The new run also keeps the superseded lines, in a table of their own.
    """
    model = ScopeModel(spark, root, scope, config=config)
    target, run = new_work_folder(spark, "corrected-warehouse"), new_run_id()
    marked = store.write_table(reviews.mark_current(model.lines, read_table(spark, root, "landing_files")),
                               target, run, "standardized_lines")
    current = marked.where("is_current")
    store.write_table(marked.where("NOT is_current"), target, run, "superseded_lines")
    tables = {"dim_providers": star.dim_providers(current), "dim_procedures": star.dim_procedures(current),
              "dim_geography": star.dim_geography(current), "fact_provider_services": star.fact_services(current)}
    written = {name: store.write_table(frame, target, run, name) for name, frame in tables.items()}
    facts, providers = written["fact_provider_services"], written["dim_providers"]
    benchmarks = store.write_table(bm.stamp_benchmarks(bm.benchmarks_by_provider(facts, providers)),
                                   target, run, store.BENCHMARKS)
    store.write_metadata(spark, target, run, {SCOPE_KEY: requested_text(model.codes), "run_id": run})
    place = (reviews.PLACE,)
    before = rules.markup_flags(model.lines, model.providers, model.benchmarks, config, extra=place)
    after = rules.markup_flags(facts, providers, benchmarks, config, extra=place)
    return reviews.correction_effects(marked, before, after)


def _renamed_columns(table_name: str, migrated: DataFrame, renames: dict[str, str]) -> DataFrame:
    """A row per renamed column with its rows, values and different values."""
    counts = [F.struct(F.lit(old).alias("legacy_name"), F.lit(new).alias("canonical_name"),
                       F.count(F.lit(1)).alias("row_count"), F.count(new).alias("non_null"),
                       F.count_distinct(new).alias("distinct_values")) for old, new in renames.items()]
    return (migrated.agg(F.array(*counts).alias("_columns"))
            .select(F.lit(table_name).alias("table_name"), F.inline("_columns")))


def migrate_legacy_names(spark: SparkSession, target: str) -> DataFrame:
    """Store the newest run of ``target`` anew with canonical column names.

    Returns a row per renamed column.  Values, types and other columns stay; where no column
    has a legacy name, nothing is written and there are no rows.
    """
    run, new = store.latest_run(spark, target), new_run_id()
    tables = store.read_warehouse(spark, target, run).tables()
    renames = {name: {c: LEGACY_TO_CANONICAL[c] for c in frame.columns if c in LEGACY_TO_CANONICAL}
               for name, frame in tables.items()}
    report = spark.createDataFrame([], "table_name string, legacy_name string, canonical_name string, "
                                       "row_count bigint, non_null bigint, distinct_values bigint")
    if not any(renames.values()):
        return report
    for name, frame in tables.items():
        migrated = store.write_table(rename_legacy(frame), target, new, name)
        if renames[name]:
            report = report.unionByName(_renamed_columns(name, migrated, renames[name]))
    entries = {row["key"]: row["value"] for row in store.current_metadata(spark, target).collect()}
    entries.pop(store.BASE_RUN, None)  # the new run holds all tables itself
    store.write_metadata(spark, target, new, entries | {"run_id": new})
    return report


def repair_warehouse(spark: SparkSession, target: str, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Create the tables that the newest run of ``target`` lacks, rebuild its benchmarks from
    the stored facts and recreate the scoring views.

    Reads stored tables only.  Returns each table and view with what was done and its rows.
    """
    run = store.latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no finished load under {target}")
    base, actions = store.base_run(spark, target, run), {store.BENCHMARKS: "rebuilt"}
    for name, schema in TABLE_SCHEMAS.items():
        actions[name] = "kept"
        for part in base.split(","):
            if not path_exists(spark, store.table_path(target, part, name)):
                store.write_table(spark.createDataFrame([], schema), target, part, name)
                actions[name] = "created"
    refresh_derived(spark, target, config)
    repaired = store.read_warehouse(spark, target)
    counts = (quality.table_census(repaired).withColumnRenamed("table_name", "object_name")
              .unionByName(quality.view_census(repaired, config).withColumnRenamed("view_name", "object_name")))
    done = F.create_map(*[F.lit(x) for pair in actions.items() for x in pair])
    return counts.select("object_name", F.coalesce(done[F.col("object_name")], F.lit("rebuilt")).alias("action"),
                         "row_count")
