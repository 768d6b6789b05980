"""Second looks at scored lines: peers by place of service, money at stake, late corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.config import RuleConfig
from peerscope.functions.numeric import as_exact, mean_of
from peerscope.operators.benchmarks import (ALW, PEER_KEY, SPECIALTY, SRV, specialty_of,
                                            variance_eligible)
from peerscope.operators.rules import variance_points
from peerscope.operators.star import HCPCS, NPI, PROVIDER_ATTRS

PLACE = "place_of_srvc"
LINE_KEY = (NPI, HCPCS, PLACE)
POINTS = "benchmark_variance_risk_points"


def place_aware_variance(variance: DataFrame, lines: DataFrame, providers: DataFrame,
                         config: RuleConfig = RuleConfig()) -> DataFrame:
    """The rows of ``variance`` scored again among peers in the same place of service.

    A line without a place, or without peers there, has no mean, no peers and no points.
    """
    eligible = lines.where(variance_eligible()).select(*LINE_KEY, ALW)
    peers = (eligible.join(specialty_of(providers), on=NPI).groupBy(*PEER_KEY, PLACE)
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(as_exact(ALW)).alias("_total"))
             .select(*PEER_KEY, PLACE,
                     mean_of(F.col("_total"), F.col("_n")).alias("place_peer_avg_allowed_amt"),
                     F.col("_n").alias("place_peer_row_count")))
    count = F.coalesce("place_peer_row_count", F.lit(0).cast("bigint"))
    return (variance.join(peers, on=[*PEER_KEY, PLACE], how="left")
            .select(NPI, SPECIALTY, HCPCS, PLACE, ALW, "peer_avg_allowed_amt",
                    "peer_group_row_count", F.col(POINTS).alias("pooled_risk_points"),
                    "place_peer_avg_allowed_amt", count.alias("place_peer_row_count"),
                    variance_points(F.col(ALW), F.col("place_peer_avg_allowed_amt"), count, config)
                    .alias("place_risk_points")))


def excess_allowed(variance: DataFrame, lines: DataFrame) -> DataFrame:
    """Per provider with variance-flagged lines: the dollars allowed above the peer mean on
    those lines, and the dollars allowed on all its lines.

    No threshold depends on the sums, so they are plain doubles, which no amount overflows.
    """
    def dollars(amount):
        return F.coalesce(F.sum(amount * F.col(SRV)), F.lit(0.0))

    flagged = (variance.where(F.col(POINTS) > 0)
               .groupBy(NPI, *[a for a in PROVIDER_ATTRS if a in variance.columns])
               .agg(F.count(F.lit(1)).alias("flagged_lines"),
                    dollars(F.col(ALW) - F.col("peer_avg_allowed_amt")).alias("excess_allowed_usd")))
    totals = lines.groupBy(NPI).agg(dollars(F.col(ALW)).alias("total_allowed_usd"))
    return flagged.join(totals, on=NPI)


def mark_current(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """``lines`` with is_current: whether a line comes from the file that arrived last among
    those with its provider, code and place.

    Files missing from ``landing_files`` count as the earliest; ties go to the greater name.
    """
    arrived = (landing_files.groupBy(F.col("file_path").alias("src_file"))
               .agg(F.max("received_at").alias("_at")))
    latest = (lines.select(*LINE_KEY, "src_file").distinct().join(arrived, on="src_file", how="left")
              .groupBy(*[F.col(k).alias(f"_{k}") for k in LINE_KEY])
              .agg(F.max(F.struct("_at", "src_file")).alias("_last")))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in LINE_KEY])
    return lines.join(latest, same_key).select(
        *lines.columns, F.col("src_file").eqNullSafe(F.col("_last.src_file")).alias("is_current"))


def correction_effects(lines: DataFrame, flags_before: DataFrame, flags_after: DataFrame) -> DataFrame:
    """Per key with a flagged line before or after the corrections: lines and flags then and
    now, and whether its flags were removed, added or kept.

    ``lines`` comes from ``mark_current``; the flags carry the place of service.
    """
    measures = ("lines_before", "lines_after", "flags_before", "flags_after")

    def part(frame: DataFrame, **counted) -> DataFrame:
        return frame.select(*LINE_KEY, *[counted.get(m, F.lit(0)).alias(m) for m in measures])

    one = F.lit(1)
    parts = part(lines, lines_before=one, lines_after=F.col("is_current").cast("int")) \
        .unionByName(part(flags_before, flags_before=one)).unionByName(part(flags_after, flags_after=one))
    status = (F.when(F.col("flags_after") == 0, "removed").when(F.col("flags_before") == 0, "added")
              .otherwise("kept"))
    return (parts.groupBy(*LINE_KEY).agg(*[F.sum(m).alias(m) for m in measures])
            .where((F.col("flags_before") > 0) | (F.col("flags_after") > 0))
            .withColumn("status", status))
