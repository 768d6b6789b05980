"""Warehouse audits: table and view counts, orphans, benchmark coverage and constraints.

Each check returns a small DataFrame; none collects fact rows.  Checks that need a
yes/no for several measures compute them in one aggregate pass over the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.config import RuleConfig
from peerscope.functions.numeric import ratio, round_half_up
from peerscope.functions.text import double_text
from peerscope.operators import benchmarks as bm
from peerscope.operators import rules
from peerscope.operators.star import FACT_COLUMNS, HCPCS, NPI, ZIP

VIEW_NAMES = {
    "markup": "v_billing_elasticity_anomalies",
    "upcoding": "v_em_upcoding_anomalies",
    "variance": "v_provider_peer_benchmark",
}
TABLE_ORDER = ("fact_provider_services", "dim_providers", "dim_procedures", "dim_geography",
               "dim_benchmarks")


@dataclass
class Warehouse:
    """The five stored tables of one warehouse scope."""

    facts: DataFrame
    providers: DataFrame
    procedures: DataFrame
    geography: DataFrame
    benchmarks: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(TABLE_ORDER, (self.facts, self.providers, self.procedures,
                                      self.geography, self.benchmarks)))


def _count_row(df: DataFrame, label_col: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias(label_col), "row_count")


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_census(w: Warehouse) -> DataFrame:
    """Rows per warehouse table with status OK or EMPTY."""
    counts = _stack([_count_row(df, "table_name", name) for name, df in w.tables().items()])
    return counts.withColumn(
        "status", F.when(F.col("row_count") > 0, F.lit("OK")).otherwise(F.lit("EMPTY")))


def scoring_views(w: Warehouse, config: RuleConfig = RuleConfig()) -> dict[str, DataFrame]:
    """The three rules evaluated over the warehouse's stored tables."""
    stats = bm.peer_stats(w.facts, w.providers)
    return {
        VIEW_NAMES["markup"]: rules.markup_flags(w.facts, w.providers, w.benchmarks, config),
        VIEW_NAMES["upcoding"]: rules.em_upcoding(rules.em_mix(w.facts), w.providers, config),
        VIEW_NAMES["variance"]: rules.peer_variance(w.facts, w.providers, w.procedures, stats,
                                                    config),
    }


def view_census(w: Warehouse, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Rows per scoring view with status OK or ZERO."""
    counts = _stack([_count_row(df, "view_name", name)
                     for name, df in scoring_views(w, config).items()])
    return counts.withColumn(
        "status", F.when(F.col("row_count") > 0, F.lit("OK")).otherwise(F.lit("ZERO")))


def specialty_provider_counts(providers: DataFrame) -> DataFrame:
    """Providers per non-NULL specialty, exact text."""
    return (providers.where(F.col(bm.SPECIALTY).isNotNull())
            .groupBy(bm.SPECIALTY).agg(F.count(F.lit(1)).alias("cnt")))


def top_specialties(providers: DataFrame, n: int = 10) -> DataFrame:
    """The n specialties with most providers, ties by name, numbered from 1."""
    top = specialty_provider_counts(providers).orderBy(F.desc("cnt"), F.asc(bm.SPECIALTY)).limit(n)
    # The window runs over at most n rows left by the limit.
    order = Window.orderBy(F.desc("cnt"), F.asc(bm.SPECIALTY))
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      bm.SPECIALTY, "cnt")


def sample_fact(facts: DataFrame) -> DataFrame:
    """The first fact row in key order, as (ordinal, column_name, value) text pairs."""
    columns = list(FACT_COLUMNS)
    first = facts.select(*columns).orderBy(*[F.asc_nulls_last(c) for c in columns]).limit(1)
    typed = dict(facts.select(*columns).dtypes)

    def as_text(c: str) -> Column:
        if typed[c] == "double":
            return double_text(F.col(c))
        return F.col(c).cast("string")

    pairs = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                               as_text(c).alias("value")) for i, c in enumerate(columns)])
    return first.select(F.explode(pairs).alias("p")).select(
        F.col("p.ordinal").cast("int").alias("ordinal"), "p.column_name", "p.value")


def _with_flag(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.select(*keys).where(present).distinct().withColumn(flag, F.lit(True))


def join_integrity(w: Warehouse) -> DataFrame:
    """Total facts, facts without a provider, their percentage and a warning flag."""
    known = _with_flag(w.providers, [NPI], "known")
    summary = (w.facts.select(NPI).join(known, on=NPI, how="left")
               .agg(F.count(F.lit(1)).alias("total_facts"),
                    F.count_if(F.col("known").isNull()).alias("orphan_facts")))
    pct = F.coalesce(round_half_up(ratio(F.col("orphan_facts"), F.col("total_facts")) * 100, 2),
                     F.lit(0.0))
    return summary.select("total_facts", "orphan_facts", pct.alias("orphan_pct"),
                          (F.col("orphan_facts") > 0).alias("has_orphans"))


def orphan_facts(w: Warehouse) -> DataFrame:
    """Facts whose NPI is absent from the provider dimension, repeats kept."""
    keys = w.providers.select(NPI).distinct()
    return w.facts.join(keys, on=NPI, how="left_anti").select(*FACT_COLUMNS)


def benchmark_presence(benchmarks: DataFrame) -> DataFrame:
    """Stored peer groups and a warning when there are none."""
    return benchmarks.agg(F.count(F.lit(1)).alias("benchmark_groups")).select(
        "benchmark_groups", (F.col("benchmark_groups") == 0).alias("warn"))


def peer_coverage(w: Warehouse) -> DataFrame:
    """Markup-eligible facts with and without a stored same-specialty, same-code benchmark."""
    keys = list(bm.PEER_KEY)
    stored = _with_flag(w.benchmarks, keys, "matched_flag")
    eligible = (rules.with_providers(w.facts.select(NPI, HCPCS, bm.SUB, bm.ALW), w.providers)
                .where(F.col(bm.SPECIALTY).isNotNull() & (F.trim(bm.SPECIALTY) != "")
                       & F.col(HCPCS).isNotNull() & F.col(bm.SUB).isNotNull()
                       & F.col(bm.ALW).isNotNull() & (F.col(bm.ALW) > 0)))
    summary = (eligible.join(stored, on=keys, how="left")
               .agg(F.count(F.lit(1)).alias("eligible"),
                    F.count_if(F.col("matched_flag").isNotNull()).alias("matched")))
    pct = F.coalesce(round_half_up(ratio(F.col("matched"), F.col("eligible")) * 100, 2),
                     F.lit(0.0))
    return summary.select("eligible", "matched",
                          (F.col("eligible") - F.col("matched")).alias("unmatched"),
                          pct.alias("coverage_pct"))


def anomalies_without_benchmark(anomalies: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Markup anomalies whose (specialty, code) has no row in ``benchmarks``."""
    keys = list(bm.PEER_KEY)
    return anomalies.join(benchmarks.select(*keys).distinct(),
                          on=keys, how="left_anti")


def fairness_verdict(w: Warehouse, config: RuleConfig = RuleConfig(),
                     anomalies: DataFrame | None = None) -> DataFrame:
    """Passes when every eligible fact is benchmarked and every anomaly has a benchmark.

    ``anomalies`` defaults to the markup view over ``w``; passing anomalies scored earlier
    (against another benchmark table) exposes groups whose benchmark has since gone.
    """
    if anomalies is None:
        anomalies = scoring_views(w, config)[VIEW_NAMES["markup"]]
    gaps = anomalies_without_benchmark(anomalies, w.benchmarks).select(
        F.lit(1).alias("gap"), F.lit(0).alias("unmatched"))
    unmatched = peer_coverage(w).select(F.lit(0).alias("gap"), F.col("unmatched"))
    both = gaps.unionByName(unmatched).agg(
        F.sum("gap").cast("bigint").alias("anomalies_without_benchmark"),
        F.sum("unmatched").cast("bigint").alias("unmatched"))
    return both.select(
        "anomalies_without_benchmark", "unmatched",
        ((F.col("anomalies_without_benchmark") == 0) & (F.col("unmatched") == 0)).alias("passed"))


def _key_violations(w: Warehouse) -> DataFrame:
    """Facts with a NULL key, and facts whose key a dimension lacks, as one row.

    Facts are first counted per key value, so only counts meet the dimensions.
    """
    dimensions = {NPI: ("npi", "provider", w.providers), HCPCS: ("hcpcs", "procedure", w.procedures),
                  ZIP: ("zip", "geography", w.geography)}
    pairs = F.array(*[F.struct(F.lit(key).alias("key"), F.col(key).alias("value")) for key in dimensions])
    counts = w.facts.select(F.inline(pairs)).groupBy("key", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = _stack([table.select(F.lit(key).alias("key"), F.col(key).alias("value")).where(F.col(key).isNotNull())
                    .distinct().withColumn("known", F.lit(True)) for key, (_, _, table) in dimensions.items()])

    def rows(key: str, missing: str, name: str) -> Column:
        found = F.sum(F.when((F.col("key") == key) & F.col(missing).isNull(), F.col("rows")))
        return F.coalesce(found, F.lit(0)).cast("bigint").alias(name)

    return counts.join(known, ["key", "value"], "left").agg(
        *[rows(key, "value", f"fact_{short}_null") for key, (short, _, _) in dimensions.items()],
        *[rows(key, "known", f"fact_fk_{name}") for key, (_, name, _) in dimensions.items()])


def constraint_audit(w: Warehouse, malformed: DataFrame) -> DataFrame:
    """Violations of key, not-null, foreign-key and numeric-type constraints, 16 rows.

    ``malformed`` is the per-table, per-column count of unparseable raw numbers.
    """
    prov = w.providers.groupBy(NPI).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("providers_pk_duplicate"),
        F.coalesce(F.sum(F.when(F.col(NPI).isNull(), F.col("count"))), F.lit(0)).cast("bigint")
        .alias("providers_pk_null"))
    keys = list(bm.PEER_KEY)
    bench = w.benchmarks.groupBy(*keys).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("benchmarks_key_duplicate"),
        F.coalesce(F.sum(F.when(F.col(bm.SPECIALTY).isNull(), F.col("count"))), F.lit(0))
        .cast("bigint").alias("benchmarks_type_null"),
        F.coalesce(F.sum(F.when(F.col(HCPCS).isNull(), F.col("count"))), F.lit(0))
        .cast("bigint").alias("benchmarks_hcpcs_null"))
    facts = _key_violations(w)

    def melt(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "constraint_name", "violations")

    numeric = (malformed.groupBy("column_name")
               .agg(F.sum("malformed").cast("bigint").alias("violations"))
               .select(F.concat(F.lit("numeric_"), F.col("column_name")).alias("constraint_name"),
                       "violations"))
    return _stack([melt(prov), melt(facts), melt(bench), numeric])
