"""The three risk rules: charge markup, level-5 visit upcoding and allowed-amount variance.

Their points are reported side by side and never added together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.config import EM_CODES, EM_TOP_CODE, RuleConfig
from peerscope.functions.numeric import as_exact, ratio, round_half_up
from peerscope.operators.benchmarks import (ALW, PAY, PEER_KEY, SPECIALTY, SRV, SUB,
                                            markup_eligible)
from peerscope.operators.star import HCPCS, NPI, PROVIDER_ATTRS, PROVIDER_COLUMNS

MARKUP_COLUMNS = (NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY, HCPCS,
                  SUB, ALW, "provider_markup_ratio", "peer_group_markup_baseline",
                  "peer_group_row_count", "elasticity_risk_points")
UPCODING_COLUMNS = (NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY,
                    "volume_level_5", "total_em_volume", "level_5_utilization_share",
                    "upcoding_risk_points")
VARIANCE_COLUMNS = (NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY,
                    HCPCS, "hcpcs_desc", "place_of_srvc", SRV, ALW, PAY,
                    "peer_avg_allowed_amt", "peer_avg_payment_amt", "peer_avg_services",
                    "peer_group_row_count", "allowed_amt_delta_vs_peer",
                    "payment_amt_delta_vs_peer", "allowed_amt_pct_vs_peer",
                    "payment_amt_pct_vs_peer", "benchmark_variance_risk_points")


def with_providers(lines: DataFrame, providers: DataFrame,
                   keys: tuple[str, ...] = (NPI,)) -> DataFrame:
    """Lines carrying their provider dimension's attributes instead of their own.

    Inner join on NPI: a line whose provider is missing from the dimension drops out.
    The provider side grows with the data, so Spark chooses the join by its size in bytes;
    if the lines are shuffled by NPI, adaptive execution splits a hot NPI's partition.
    """
    own = [c for c in lines.columns if c not in PROVIDER_ATTRS]
    side = providers.select(*keys, *PROVIDER_ATTRS)
    return lines.select(*own).join(side, on=list(keys))


def markup_flags(lines: DataFrame, providers: DataFrame, benchmarks: DataFrame,
                 config: RuleConfig = RuleConfig(), keys: tuple[str, ...] = (NPI,),
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose submitted/allowed ratio is strictly above ``markup_factor`` times their
    peer baseline, in peer groups of at least ``markup_min_peers`` lines.

    ``keys`` joins lines to providers (a leading scope column may precede the NPI, and is
    then also part of the benchmark key).  ``extra`` line columns are carried to the output.
    """
    scope_keys = [k for k in keys if k != NPI]
    baseline = (benchmarks
                .where(F.col("peer_avg_markup_ratio").isNotNull()
                       & (F.col("peer_row_count") >= config.markup_min_peers))
                .select(*scope_keys, *PEER_KEY, "peer_avg_markup_ratio", "peer_row_count"))
    candidates = lines.where(markup_eligible()).select(*keys, HCPCS, SUB, ALW, *extra)
    joined = (with_providers(candidates, providers, keys)
              .join(baseline, on=scope_keys + list(PEER_KEY)))
    line_ratio = ratio(SUB, ALW)
    flagged = joined.where(line_ratio > F.col("peer_avg_markup_ratio") * config.markup_factor)
    return flagged.select(
        *scope_keys, NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY,
        HCPCS, SUB, ALW,
        round_half_up(line_ratio, 2).alias("provider_markup_ratio"),
        round_half_up(F.col("peer_avg_markup_ratio"), 2).alias("peer_group_markup_baseline"),
        F.col("peer_row_count").alias("peer_group_row_count"),
        F.lit(config.markup_points).cast("int").alias("elasticity_risk_points"),
        *extra)


def em_mix(lines: DataFrame) -> DataFrame:
    """Per provider: level-5 visit services and all visit services over codes 99211-99215."""
    visits = lines.where(F.col(HCPCS).isin(list(EM_CODES)))
    top = F.when(F.col(HCPCS) == F.lit(EM_TOP_CODE), F.col(SRV))
    return (visits.groupBy(NPI)
            .agg(F.coalesce(F.sum(as_exact(top)).cast("double"), F.lit(0.0))
                 .alias("volume_level_5"),
                 F.sum(as_exact(SRV)).cast("double").alias("total_em_volume")))


def em_upcoding(mix: DataFrame, providers: DataFrame,
                config: RuleConfig = RuleConfig()) -> DataFrame:
    """Providers with more than ``upcoding_share`` of at least ``upcoding_min_volume`` visit
    services at level 5.  There is no peer comparison; a NULL specialty can be flagged."""
    share = ratio("volume_level_5", "total_em_volume")
    scored = (mix.where(F.col("total_em_volume") > 0)
              .join(providers.select(*PROVIDER_COLUMNS), on=NPI)
              .where((F.col("total_em_volume") >= config.upcoding_min_volume)
                     & (share > config.upcoding_share)))
    return scored.select(
        NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY,
        "volume_level_5", "total_em_volume",
        round_half_up(share * 100, 2).alias("level_5_utilization_share"),
        F.lit(config.upcoding_points).cast("int").alias("upcoding_risk_points"))


def variance_points(allowed: Column, mean: Column, peers: Column, config: RuleConfig) -> Column:
    """Points of an allowed amount far above the mean of enough peers; 0 without any."""
    above = ratio(allowed - mean, mean)
    eligible = (peers >= config.variance_min_peers) & (mean > 0)
    return (F.when(eligible & (above >= config.variance_high), config.variance_high_points)
            .when(eligible & (above >= config.variance_mid), config.variance_mid_points)
            .otherwise(0).cast("int"))


def peer_variance(lines: DataFrame, providers: DataFrame, procedures: DataFrame,
                  stats: DataFrame, config: RuleConfig = RuleConfig(),
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Every line scored against its peer group's mean allowed amount.

    Lines with NULL amounts are kept (their deltas are NULL and they score 0); a NULL
    specialty matches no peer group.  Both lookups are bounded by the code domain.
    ``extra`` line columns are carried to the output.
    """
    base = lines.select(NPI, HCPCS, "place_of_srvc", SRV, ALW, PAY, *extra)
    joined = (with_providers(base, providers)
              .join(procedures.select(HCPCS, "hcpcs_desc"), on=HCPCS)
              .join(stats.select(*PEER_KEY, "peer_avg_allowed_amt",
                                                    "peer_avg_payment_amt", "peer_avg_services",
                                                    "peer_group_row_count"),
                    on=list(PEER_KEY)))
    mean_alw = F.col("peer_avg_allowed_amt")
    mean_pay = F.col("peer_avg_payment_amt")
    points = variance_points(F.col(ALW), mean_alw, F.col("peer_group_row_count"), config)
    return joined.select(
        NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY, HCPCS,
        "hcpcs_desc", "place_of_srvc", SRV, ALW, PAY, "peer_avg_allowed_amt",
        "peer_avg_payment_amt", "peer_avg_services", "peer_group_row_count",
        round_half_up(F.col(ALW) - mean_alw, 2).alias("allowed_amt_delta_vs_peer"),
        round_half_up(F.col(PAY) - mean_pay, 2).alias("payment_amt_delta_vs_peer"),
        round_half_up(ratio(F.col(ALW) - mean_alw, mean_alw) * 100, 2)
        .alias("allowed_amt_pct_vs_peer"),
        round_half_up(ratio(F.col(PAY) - mean_pay, mean_pay) * 100, 2)
        .alias("payment_amt_pct_vs_peer"),
        points.alias("benchmark_variance_risk_points"), *extra)


def scored_lines(lines: DataFrame, providers: DataFrame, benchmarks: DataFrame,
                 stats: DataFrame, config: RuleConfig = RuleConfig(),
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its provider's attributes, whether it meets the markup rule and its
    peer-variance points, from one line-to-provider join.

    Jobs that summarize several rules read this instead of evaluating each rule on its
    own, so the line set is shuffled once.  The baseline and peer-statistics lookups are
    bounded by the code domain.  ``markup_hit`` is
    true exactly for the rows of ``markup_flags``; ``variance_points`` equals the points
    ``peer_variance`` gives the line (0 when it has no peer group).
    """
    baseline = (benchmarks
                .where(F.col("peer_avg_markup_ratio").isNotNull()
                       & (F.col("peer_row_count") >= config.markup_min_peers))
                .select(*PEER_KEY, F.col("peer_avg_markup_ratio").alias("_baseline")))
    peers = stats.select(*PEER_KEY, F.col("peer_avg_allowed_amt").alias("_mean"),
                         F.col("peer_group_row_count").alias("_peers"))
    base = lines.select(NPI, HCPCS, SUB, ALW, *extra)
    joined = (with_providers(base, providers)
              .join(baseline, on=list(PEER_KEY), how="left")
              .join(peers, on=list(PEER_KEY), how="left"))
    hit = F.coalesce(markup_eligible()
                     & (ratio(SUB, ALW) > F.col("_baseline") * config.markup_factor),
                     F.lit(False))
    points = variance_points(F.col(ALW), F.col("_mean"), F.col("_peers"), config)
    return joined.select(NPI, *PROVIDER_ATTRS, HCPCS, *extra, hit.alias("markup_hit"),
                         points.alias("variance_points"))
