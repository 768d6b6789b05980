"""Peer benchmarks and peer statistics per (specialty, procedure code).

A peer group pools every line with the same specialty and code across states and places
of service.  Means are unweighted by volume and counts are of lines, repeats included.

Provider-keyed groups take one join of the eligible lines (only the columns the measures
need) to the provider dimension's specialty on NPI, then one aggregate by peer key.  The
aggregate combines exact decimal partial sums map-side, so only one small row per group
and task is shuffled even for a peer group holding a large share of the lines; a hot NPI
in the join is split by adaptive execution.  (A line rarely shares its NPI and code with
many others, so reducing per (NPI, code) first would shuffle the lines twice.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.functions.numeric import as_exact, mean_of, ratio, round_half_up
from peerscope.operators.star import HCPCS, NPI

SPECIALTY = "rndrg_prvdr_type"
PEER_KEY = (SPECIALTY, HCPCS)
BENCHMARK_MEASURES = ("peer_avg_submitted_charge", "peer_avg_allowed_amt",
                      "peer_avg_payment_amt", "peer_avg_markup_ratio", "peer_row_count")
BENCHMARK_COLUMNS = (*PEER_KEY, *BENCHMARK_MEASURES)
SUM_COLUMNS = ("n", "s_sub", "s_alw", "s_pay", "n_pay", "s_ratio")
PEER_STATS_COLUMNS = (*PEER_KEY, "peer_avg_allowed_amt", "peer_avg_payment_amt",
                      "peer_avg_services", "peer_group_row_count")

SUB = "avg_srvc_smtd_chrg"
ALW = "avg_medcr_alwd_amt"
PAY = "avg_medcr_pymt_amt"
SRV = "tot_srvcs"


def markup_eligible() -> Column:
    """Lines whose markup can be measured: a submitted charge and a positive allowed amount."""
    return F.col(SUB).isNotNull() & (F.col(ALW) > 0)


def variance_eligible() -> Column:
    """Lines with allowed, payment and services present (zero and negative included)."""
    return F.col(ALW).isNotNull() & F.col(PAY).isNotNull() & F.col(SRV).isNotNull()


def _markup_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and exact sums (SUM_COLUMNS) of markup-eligible ``lines`` grouped by ``keys``."""
    return (lines.where(markup_eligible()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(as_exact(SUB)).alias("s_sub"),
                 F.sum(as_exact(ALW)).alias("s_alw"),
                 F.sum(as_exact(PAY)).alias("s_pay"),
                 F.count(PAY).alias("n_pay"),
                 F.sum(as_exact(ratio(SUB, ALW))).alias("s_ratio")))


def measures_of(sums: DataFrame, keys: list[str] | tuple[str, ...] = PEER_KEY) -> DataFrame:
    """Benchmark measures from the counts and sums of each group."""
    return sums.select(
        *keys,
        round_half_up(mean_of(F.col("s_sub"), F.col("n")), 4).alias("peer_avg_submitted_charge"),
        round_half_up(mean_of(F.col("s_alw"), F.col("n")), 4).alias("peer_avg_allowed_amt"),
        round_half_up(mean_of(F.col("s_pay"), F.col("n_pay")), 4).alias("peer_avg_payment_amt"),
        round_half_up(mean_of(F.col("s_ratio"), F.col("n")), 6).alias("peer_avg_markup_ratio"),
        F.col("n").cast("bigint").alias("peer_row_count"))


def specialty_of(providers: DataFrame, keys: tuple[str, ...] = (NPI,)) -> DataFrame:
    """The provider dimension's specialty by key."""
    return providers.select(*keys, SPECIALTY)


def benchmarks_by_line(lines: DataFrame) -> DataFrame:
    """Benchmarks keyed by each line's own specialty (lines with a NULL one are skipped)."""
    return measures_of(_markup_sums(lines.where(F.col(SPECIALTY).isNotNull()), list(PEER_KEY)))


def peer_sums(lines: DataFrame, providers: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Counts and exact sums behind the benchmarks, by the provider dimension's specialty.

    Sums of separate deliveries add up to those of all their lines (``added_sums``).
    """
    part = list(partition)
    eligible = lines.where(markup_eligible()).select(*part, NPI, HCPCS, SUB, ALW, PAY)
    joined = (eligible.join(specialty_of(providers, (*part, NPI)), on=part + [NPI])
              .where(F.col(SPECIALTY).isNotNull()))
    return _markup_sums(joined, part + list(PEER_KEY))


def added_sums(sums: DataFrame) -> DataFrame:
    """One row per peer group from the sums of several deliveries."""
    return sums.groupBy(*PEER_KEY).agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in SUM_COLUMNS])


def benchmarks_by_provider(lines: DataFrame, providers: DataFrame,
                           partition: tuple[str, ...] = ()) -> DataFrame:
    """Benchmarks keyed by the provider dimension's specialty; the table the markup rule reads.

    ``partition`` adds leading key columns (such as a state) present on both inputs, so
    several independent scopes are computed in one pass.
    """
    return measures_of(peer_sums(lines, providers, partition), (*partition, *PEER_KEY))


def peer_stats(lines: DataFrame, providers: DataFrame) -> DataFrame:
    """Unrounded means of allowed, payment and services per peer group (NULL specialty is
    a group of its own) over variance-eligible lines, with the line count."""
    eligible = lines.where(variance_eligible()).select(NPI, HCPCS, ALW, PAY, SRV)
    grouped = (eligible.join(specialty_of(providers), on=NPI)
               .groupBy(*PEER_KEY)
               .agg(F.count(F.lit(1)).alias("n"), F.sum(as_exact(ALW)).alias("s_alw"),
                    F.sum(as_exact(PAY)).alias("s_pay"), F.sum(as_exact(SRV)).alias("s_srv")))
    return grouped.select(
        *PEER_KEY,
        mean_of(F.col("s_alw"), F.col("n")).alias("peer_avg_allowed_amt"),
        mean_of(F.col("s_pay"), F.col("n")).alias("peer_avg_payment_amt"),
        mean_of(F.col("s_srv"), F.col("n")).alias("peer_avg_services"),
        F.col("n").cast("bigint").alias("peer_group_row_count"))


def stamp_benchmarks(benchmarks: DataFrame, computed_at: Column | None = None) -> DataFrame:
    """The stored form: a run-unique benchmark_id and the build time."""
    when = computed_at if computed_at is not None else F.current_timestamp()
    return benchmarks.select(F.monotonically_increasing_id().alias("benchmark_id"),
                             *BENCHMARK_COLUMNS, when.alias("computed_at"))
