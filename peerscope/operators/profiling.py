"""Data-profiling and risk-summary operators over standardized lines and rule outputs.

Grouped counts are computed bottom-up: rows are first reduced by the finest key with a
hash aggregate (which combines map-side), and only those partial counts are regrouped,
so a key holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.config import RuleConfig
from peerscope.functions.numeric import as_exact, mean_of, ratio, round_half_up
from peerscope.operators.benchmarks import (ALW, BENCHMARK_MEASURES, PEER_KEY, SPECIALTY, SUB,
                                            markup_eligible)
from peerscope.operators.standardize import LINE_COLUMNS, STATE
from peerscope.operators.star import HCPCS, NPI, PROVIDER_ATTRS, PROVIDER_COLUMNS


def conflicting_provider_attributes(lines: DataFrame) -> DataFrame:
    """NPIs whose lines carry two or more distinct attribute tuples (NULL equals NULL)."""
    variants = lines.groupBy(NPI, *PROVIDER_ATTRS).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy(NPI)
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("lines"),
                 F.count_distinct(SPECIALTY).alias("specialties"))
            .where(F.col("variants") >= 2))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines identical in all fifteen columns (NULL equals NULL), with copies."""
    return (lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def resent_lines(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """(NPI, code, place) keys delivered in two or more files, and the latest such file."""
    key = [NPI, HCPCS, "place_of_srvc"]
    per_file = lines.groupBy(*key, "src_file").agg(F.count(F.lit(1)).alias("n"))
    landed = landing_files.select(F.col("file_path").alias("src_file"),
                                                     "received_at").distinct()
    per_file = per_file.join(landed, on="src_file", how="left")
    latest = F.max(F.struct(F.col("received_at"), F.col("src_file")))
    return (per_file.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("lines"),
                 latest.alias("latest"))
            .where(F.col("files") >= 2)
            .select(*key, "files", "lines", F.col("latest.src_file").alias("latest_file"),
                    F.col("latest.received_at").alias("latest_received_at")))


def _side(df: DataFrame, tag: str, measures: tuple[str, ...]) -> DataFrame:
    return df.select(*PEER_KEY, F.lit(tag).alias("side"),
                     *[F.col(m).alias(m) for m in measures])


def _pick(tag: str, measure: str) -> Column:
    return F.max(F.when(F.col("side") == tag, F.col(measure)))


def benchmark_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Peer groups new, dropped, the same or changed between stored and fresh benchmarks."""
    m = ("peer_avg_markup_ratio", "peer_row_count")
    both = _side(stored, "stored", m).unionByName(_side(fresh, "fresh", m))
    g = both.groupBy(*PEER_KEY).agg(
        F.max((F.col("side") == "stored").cast("int")).alias("in_stored"),
        F.max((F.col("side") == "fresh").cast("int")).alias("in_fresh"),
        _pick("stored", m[0]).alias("stored_markup"), _pick("fresh", m[0]).alias("fresh_markup"),
        _pick("stored", m[1]).alias("stored_count"), _pick("fresh", m[1]).alias("fresh_count"))
    status = (F.when(F.col("in_stored") == 0, F.lit("new"))
              .when(F.col("in_fresh") == 0, F.lit("dropped"))
              .when(F.col("stored_markup").eqNullSafe(F.col("fresh_markup"))
                    & F.col("stored_count").eqNullSafe(F.col("fresh_count")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return g.select(*PEER_KEY, status.alias("status"), "stored_markup", "fresh_markup",
                    (F.col("fresh_markup") - F.col("stored_markup")).alias("markup_change"),
                    "stored_count", "fresh_count")


def builder_disagreement(by_line: DataFrame, by_provider: DataFrame) -> DataFrame:
    """Peer groups where line-keyed and provider-keyed benchmarks differ or exist only once."""
    both = (_side(by_line, "line", BENCHMARK_MEASURES)
            .unionByName(_side(by_provider, "provider", BENCHMARK_MEASURES)))
    aggs = [F.max((F.col("side") == "line").cast("int")).alias("in_line"),
            F.max((F.col("side") == "provider").cast("int")).alias("in_provider")]
    for measure in BENCHMARK_MEASURES:
        aggs += [_pick("line", measure).alias(f"l_{measure}"),
                 _pick("provider", measure).alias(f"p_{measure}")]
    g = both.groupBy(*PEER_KEY).agg(*aggs)
    agree = (F.col("in_line") == 1) & (F.col("in_provider") == 1)
    for measure in BENCHMARK_MEASURES:
        agree = agree & F.col(f"l_{measure}").eqNullSafe(F.col(f"p_{measure}"))
    return g.where(~agree).select(
        *PEER_KEY, (F.col("in_line") == 1).alias("in_line_builder"),
        (F.col("in_provider") == 1).alias("in_provider_builder"),
        F.col("l_peer_row_count").alias("line_row_count"),
        F.col("p_peer_row_count").alias("provider_row_count"),
        F.col("l_peer_avg_markup_ratio").alias("line_markup"),
        F.col("p_peer_avg_markup_ratio").alias("provider_markup"))


def without_stored_benchmark(anomalies: DataFrame, stored: DataFrame) -> DataFrame:
    """Anomalies whose (specialty, code) has no stored benchmark row."""
    keys = list(PEER_KEY)
    return anomalies.join(stored.select(*keys).distinct(), on=keys,
                          how="left_anti")


def provider_risk_profile(scored: DataFrame, upcoding: DataFrame, providers: DataFrame,
                          config: RuleConfig = RuleConfig()) -> DataFrame:
    """Per provider hit by any rule: markup lines, upcoding points and variance lines by
    score, and how many rules fired.  Points are never summed across rules.

    ``scored`` is the per-line output of ``rules.scored_lines``.
    """
    per = scored.groupBy(NPI).agg(
        F.count_if("markup_hit").alias("markup_lines"),
        F.count_if(F.col("variance_points") == config.variance_high_points).alias("variance_40_lines"),
        F.count_if(F.col("variance_points") == config.variance_mid_points).alias("variance_20_lines"))
    flagged = upcoding.select(NPI).distinct().withColumn("upcoded", F.lit(True))
    hits = per.join(flagged, on=NPI, how="full")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("markup_lines", "variance_40_lines", "variance_20_lines")]
    hits = hits.select(NPI, *counts, F.coalesce("upcoded", F.lit(False)).alias("upcoded"))
    rules_hit = ((F.col("markup_lines") > 0).cast("int") + F.col("upcoded").cast("int")
                 + ((F.col("variance_40_lines") + F.col("variance_20_lines")) > 0).cast("int"))
    return (hits.where(rules_hit > 0)
            .join(providers.select(*PROVIDER_COLUMNS), on=NPI)
            .select(NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY,
                    "markup_lines",
                    F.when(F.col("upcoded"), F.lit(config.upcoding_points)).otherwise(F.lit(0))
                    .cast("int").alias("upcoding_points"),
                    "variance_40_lines", "variance_20_lines", rules_hit.cast("int")
                    .alias("rules_hit")))


def specialty_risk_summary(scored: DataFrame, upcoding: DataFrame) -> DataFrame:
    """Per provider specialty (NULL is its own row): providers, lines and rule hits."""
    per_provider = scored.groupBy(SPECIALTY, NPI).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("markup_hit").alias("m"),
        F.count_if(F.col("variance_points") > 0).alias("v"))
    base = per_provider.groupBy(SPECIALTY).agg(
        F.count(F.lit(1)).alias("providers"), F.sum("n").cast("bigint").alias("lines"),
        F.sum("m").cast("bigint").alias("markup_lines"),
        F.sum("v").cast("bigint").alias("variance_lines"))
    up = upcoding.groupBy(SPECIALTY).agg(F.count(F.lit(1)).alias("upcoding_providers"))
    joined = base.join(up, on=base[SPECIALTY].eqNullSafe(up[SPECIALTY]), how="left")
    return joined.select(
        base[SPECIALTY].alias(SPECIALTY), "providers", "lines", "markup_lines",
        F.coalesce("upcoding_providers", F.lit(0)).cast("bigint").alias("upcoding_providers"),
        "variance_lines", (F.col("markup_lines") / F.col("lines") * 100).alias("markup_line_pct"))


def state_risk_summary(scored: DataFrame, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Per state of the scope: lines, providers, and lines meeting the markup rule and
    each peer-variance score.  ``scored`` carries each line's own state."""
    per_provider = scored.groupBy(STATE, NPI).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("markup_hit").alias("m"),
        F.count_if(F.col("variance_points") == config.variance_high_points).alias("v40"),
        F.count_if(F.col("variance_points") == config.variance_mid_points).alias("v20"))
    return per_provider.groupBy(STATE).agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("providers"),
        F.sum("m").cast("bigint").alias("markup_lines"),
        F.sum("v40").cast("bigint").alias("variance_40_lines"),
        F.sum("v20").cast("bigint").alias("variance_20_lines"))


def peer_group_size_buckets(benchmarks: DataFrame) -> DataFrame:
    """Peer groups and their lines by size: under 10, 10 to 19, 20 and more."""
    n = F.col("peer_row_count")
    buckets = {"under_10": n < 10, "10_to_19": (n >= 10) & (n < 20), "20_plus": n >= 20}
    aggs = []
    for name, cond in buckets.items():
        aggs += [F.count_if(cond).alias(f"g_{name}"),
                 F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint").alias(f"l_{name}")]
    one = benchmarks.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("bucket"), F.col(f"g_{name}").alias("groups"),
                              F.col(f"l_{name}").alias("lines")) for name in buckets])
    return one.select(F.explode(rows).alias("b")).select("b.bucket", "b.groups", "b.lines")


def approx_markup_quantiles(lines: DataFrame, providers: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line markups per peer group.

    Each percentile is a value of the group whose rank is within n / ``accuracy`` of the
    exact rank; small groups are exact.  The sketches merge map-side, so a skewed group
    costs one bounded sketch per task.
    """
    eligible = (lines.where(markup_eligible()).select(NPI, HCPCS, ratio(SUB, ALW).alias("r"))
                .join(providers.select(NPI, SPECIALTY), on=NPI)
                .where(F.col(SPECIALTY).isNotNull()))
    q = F.percentile_approx("r", [0.5, 0.9, 0.99], accuracy)
    return (eligible.groupBy(*PEER_KEY)
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
            .select(*PEER_KEY, "line_count", F.col("q")[0].alias("markup_p50"),
                    F.col("q")[1].alias("markup_p90"), F.col("q")[2].alias("markup_p99")))


def approx_distinct_providers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines per code (exact) and a HyperLogLog estimate of distinct NPIs billing it."""
    return lines.groupBy(HCPCS).agg(F.count(F.lit(1)).alias("lines"),
                                    F.approx_count_distinct(NPI, rsd).alias("providers_estimate"))


def provider_markup_trend(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per (NPI, code) and delivered file, in arrival order: the mean markup ratio of the
    file's eligible lines and its change from the same provider and code's previous
    delivery.

    Lines are first aggregated per (NPI, code, file); the window then runs within one
    (NPI, code) over at most one row per delivered file.
    """
    per_file = (lines.where(markup_eligible())
                .groupBy(NPI, HCPCS, "src_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(as_exact(ratio(SUB, ALW))).alias("s_ratio")))
    landed = landing_files.select(F.col("file_path").alias("src_file"),
                                                     "received_at").distinct()
    per_file = per_file.join(landed, on="src_file", how="left")
    mean_ratio = round_half_up(mean_of(F.col("s_ratio"), F.col("lines")), 6)
    order = Window.partitionBy(NPI, HCPCS).orderBy(F.asc_nulls_first("received_at"),
                                                   F.asc("src_file"))
    previous = F.lag("mean_markup_ratio").over(order)
    return (per_file.select(NPI, HCPCS, "src_file", "received_at", "lines",
                            mean_ratio.alias("mean_markup_ratio"))
            .select(NPI, HCPCS, "src_file", "received_at",
                    F.row_number().over(order).cast("int").alias("delivery_seq"),
                    F.col("lines").cast("bigint").alias("lines"), "mean_markup_ratio",
                    previous.alias("previous_markup_ratio"),
                    (F.col("mean_markup_ratio") - previous).alias("markup_change")))


def scope_comparison(pooled: DataFrame, single_state: DataFrame) -> DataFrame:
    """Per (NPI, code) flagged in either scoping: markup-flagged lines when peers are pooled
    over the whole scope and when each line is scored within its own state only.

    ``pooled`` holds markup flags of the multi-state scope, ``single_state`` those of the
    single-state scopes restricted to the same states.
    """
    key = [NPI, HCPCS]
    both = (pooled.select(*key, F.lit(1).alias("p"), F.lit(0).alias("s"))
            .unionByName(single_state.select(*key, F.lit(0).alias("p"), F.lit(1).alias("s"))))
    counts = both.groupBy(*key).agg(F.sum("p").cast("bigint").alias("pooled_lines"),
                                    F.sum("s").cast("bigint").alias("single_state_lines"))
    status = (F.when((F.col("pooled_lines") > 0) & (F.col("single_state_lines") > 0),
                     F.lit("both"))
              .when(F.col("pooled_lines") > 0, F.lit("pooled_only"))
              .otherwise(F.lit("single_state_only")))
    return counts.select(*key, "pooled_lines", "single_state_lines", status.alias("status"))
