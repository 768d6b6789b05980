"""Streaming ingest of landing files and continuous scoring.

Each extract layout lands as Parquet files in its own folder; a file source per layout
reads them in arrival order (modification time).  A micro-batch takes the whole files that have
landed, up to a number of bytes, so a backlog of many small files costs what its rows cost, not
a round of planning, state and commits for every file.  Rows are standardized exactly as the
batch job does.  Sinks are exactly-once: the file sink and
``foreachBatch`` writes are keyed by the micro-batch id, and the checkpoint records which
files were consumed, so a stopped query resumes without losing or repeating a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from peerscope.config import EM_CODES, EM_TOP_CODE, RuleConfig
from peerscope.functions.numeric import as_exact, ratio, round_half_up
from peerscope.operators import rules
from peerscope.operators.benchmarks import SPECIALTY, SRV
from peerscope.operators.standardize import standardize
from peerscope.operators.star import HCPCS, NPI, PROVIDER_ATTRS
from peerscope.sources.extracts import resolve_headers


# Size of the files that one micro-batch takes from a landing folder; a larger file is taken alone.
BATCH_BYTES = 1 << 30


@dataclass(frozen=True)
class LandingLayout:
    """A landing folder receiving files of one extract layout, and that layout's schema."""

    name: str
    folder: str
    schema: StructType


def line_stream(spark: SparkSession, layouts: list[LandingLayout], codes: tuple[str, ...],
                strict: bool = False, files_per_batch: int | None = None,
                bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame of standardized lines from every landing folder.

    ``files_per_batch``, if given, limits a micro-batch instead of ``bytes_per_batch``.
    """
    limit = (("maxFilesPerTrigger", files_per_batch) if files_per_batch
             else ("maxBytesPerTrigger", bytes_per_batch))
    stream = None
    for layout in layouts:
        raw = (spark.readStream.schema(layout.schema)
               .option(*limit).parquet(layout.folder))
        lines = standardize(resolve_headers(raw, layout.name), codes, strict)
        stream = lines if stream is None else stream.unionByName(lines)
    return stream


def start_line_ingest(lines: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append every new file's lines to the Parquet line table at ``sink``."""
    writer = (lines.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def markup_stream(lines: DataFrame, providers: DataFrame, benchmarks: DataFrame,
                  config: RuleConfig = RuleConfig()) -> DataFrame:
    """Flag lines as they arrive against a fixed provider dimension and benchmark table
    (stream-static joins), with the line's source file.

    Providers are many, and a broadcast would send them all through the driver in every
    micro-batch; so they are joined by a shuffle.
    """
    return rules.markup_flags(lines, providers.hint("merge"), benchmarks, config, extra=("src_file",))


def start_markup_flags(lines: DataFrame, providers: DataFrame, benchmarks: DataFrame,
                       sink: str, checkpoint: str, config: RuleConfig = RuleConfig(),
                       available_now: bool = True) -> StreamingQuery:
    """Continuously append markup flags to the Parquet table at ``sink``."""
    return start_line_ingest(markup_stream(lines, providers, benchmarks, config), sink,
                             checkpoint, available_now)


def provider_state(lines: DataFrame) -> DataFrame:
    """Running per-provider state: attributes as the provider dimension picks them over
    the lines seen so far, and exact level-5 and total office-visit volumes."""
    visit = F.col(HCPCS).isin(list(EM_CODES))
    order = []
    for a in PROVIDER_ATTRS:
        order += [F.col(a).isNull().alias(f"{a}__null"), F.col(a).alias(a)]
    return lines.groupBy(NPI).agg(
        F.min(F.struct(*order)).alias("attrs"),
        F.max(visit.cast("int")).alias("has_visits"),
        F.sum(as_exact(F.when(F.col(HCPCS) == F.lit(EM_TOP_CODE), F.col(SRV)))).alias("v5"),
        F.sum(as_exact(F.when(visit, F.col(SRV)))).alias("total"))


def start_em_state(lines: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep per-provider visit state in the checkpoint's state store and append each
    micro-batch's changed providers to a change log at ``sink``, one folder per batch
    (a retried batch overwrites its own folder)."""
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}"))

    writer = (provider_state(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_upcoding(spark: SparkSession, sink: str,
                     config: RuleConfig = RuleConfig()) -> DataFrame:
    """Upcoding flags from the newest state of every provider in the change log."""
    log = spark.read.parquet(sink)
    latest = (log.groupBy(NPI)
              .agg(F.max(F.struct("batch_id", "attrs", "has_visits", "v5", "total")).alias("s"))
              .select(NPI, "s.attrs", "s.has_visits", "s.v5", "s.total"))
    mix = latest.where(F.col("has_visits") == 1).select(
        NPI, *[F.col(f"attrs.{a}").alias(a) for a in PROVIDER_ATTRS],
        F.coalesce(F.col("v5").cast("double"), F.lit(0.0)).alias("volume_level_5"),
        F.col("total").cast("double").alias("total_em_volume"))
    share = ratio("volume_level_5", "total_em_volume")
    flagged = mix.where((F.col("total_em_volume") > 0)
                        & (F.col("total_em_volume") >= config.upcoding_min_volume)
                        & (share > config.upcoding_share))
    return flagged.select(
        NPI, "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", SPECIALTY,
        "volume_level_5", "total_em_volume",
        round_half_up(share * 100, 2).alias("level_5_utilization_share"),
        F.lit(config.upcoding_points).cast("int").alias("upcoding_risk_points"))
