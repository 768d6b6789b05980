"""Memo material for markup anomalies: ranking, audit context, narratives and documents.

Everything is a column expression over the anomaly rows, so it runs for every anomaly
on the cluster; only memo rendering to files happens per row, in tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.config import RuleConfig
from peerscope.functions.text import (count_text, full_name, grouped_count_text, latin1_safe,
                                      memo_stamp, money_text, rank_text, ratio_text, yes_no)
from peerscope.operators.ranking import number_rows
from peerscope.operators.rules import MARKUP_COLUMNS
from peerscope.operators.scope import scope_tag

RATIO = "provider_markup_ratio"
BASELINE = "peer_group_markup_baseline"
PEERS = "peer_group_row_count"
# Fixed next step of the rule-based narrative.
NEXT_STEP = ("Next step: pull the claim-level detail for this code and compare the "
             "submitted charges with the provider's fee schedule.")
# Fixed recommended actions printed on every memo.
RECOMMENDED_ACTIONS = (
    "Request the provider's charge master for this procedure code.",
    "Compare submitted charges with the peer distribution for the same specialty.",
    "Review a sample of claims for documentation supporting the billed level.",
    "Escalate to the program integrity unit if the markup is not explained.",
)
NARRATIVE_SOURCE_EXTERNAL = "ai"
NARRATIVE_SOURCE_FALLBACK = "benchmark"


def rank_order() -> list[Column]:
    return [F.desc(RATIO), F.asc_nulls_last("rndrg_npi"), F.asc_nulls_last("hcpcs_cd"),
            F.asc_nulls_last("avg_srvc_smtd_chrg"), F.asc_nulls_last("avg_medcr_alwd_amt")]


def ranked_anomalies(anomalies: DataFrame) -> DataFrame:
    """All anomalies numbered from 1 by rounded ratio (highest first) and a full tie-break."""
    return number_rows(anomalies.select(*MARKUP_COLUMNS), rank_order(), "anomaly_rank")


def top_anomalies(anomalies: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` anomalies of the ranking with the number actually returned.

    A distributed top-k: each task keeps its best ``n`` rows; the window then runs over at
    most ``n`` rows.
    """
    top = anomalies.select(*MARKUP_COLUMNS).orderBy(*rank_order()).limit(n)
    order = Window.orderBy(*rank_order())
    return top.select(F.row_number().over(order).cast("bigint").alias("anomaly_rank"),
                      F.count(F.lit(1)).over(Window.partitionBy()).alias("anomaly_total"),
                      *MARKUP_COLUMNS)


def risk_tier(config: RuleConfig = RuleConfig()) -> Column:
    """Our own tiers: HIGH above ``tier_high_factor`` times the baseline, MEDIUM for any
    other flagged line, LOW when the line carries no markup points."""
    return (F.when(F.col("elasticity_risk_points") <= 0, F.lit("LOW"))
            .when(F.col(RATIO) > F.col(BASELINE) * config.tier_high_factor, F.lit("HIGH"))
            .otherwise(F.lit("MEDIUM")))


def audit_context(ranked: DataFrame, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Each ranked anomaly nested into provider, procedure, billing and risk groups."""
    return ranked.select(
        "anomaly_rank",
        F.struct(F.col("rndrg_npi").alias("npi"),
                 F.col("rndrg_prvdr_first_name").alias("first_name"),
                 F.col("rndrg_prvdr_last_org_name").alias("last_name_or_org"),
                 F.col("rndrg_prvdr_type").alias("specialty")).alias("provider"),
        F.struct(F.col("hcpcs_cd").alias("hcpcs_code")).alias("procedure"),
        F.struct(F.col("avg_srvc_smtd_chrg").alias("avg_submitted_charge_usd"),
                 F.col("avg_medcr_alwd_amt").alias("avg_medicare_allowed_amt_usd"),
                 F.col(RATIO).alias(RATIO), F.col(BASELINE).alias(BASELINE),
                 F.col(PEERS).alias("peer_group_size_service_lines")).alias("billing_metrics"),
        F.struct(F.col("elasticity_risk_points").alias("elasticity_risk_points"),
                 risk_tier(config).alias("risk_tier")).alias("risk_assessment"))


def fallback_narrative(context: DataFrame) -> DataFrame:
    """The rule-based narrative of each audit context, with its ratio and baseline text."""
    ratio_t = ratio_text(F.col(f"billing_metrics.{RATIO}"))
    base_t = ratio_text(F.col(f"billing_metrics.{BASELINE}"))
    specialty = F.coalesce(F.col("provider.specialty"), F.lit("N/A"))
    narrative = F.concat(
        F.lit("Provider NPI "), F.col("provider.npi"), F.lit(" ("), specialty,
        F.lit(") billed HCPCS "), F.col("procedure.hcpcs_code"),
        F.lit(" at a markup of "), ratio_t, F.lit(" against a peer baseline of "), base_t,
        F.lit(" across "), count_text(F.col("billing_metrics.peer_group_size_service_lines")),
        F.lit(" peer service lines. Risk tier "), F.col("risk_assessment.risk_tier"),
        F.lit(" with "), F.col("risk_assessment.elasticity_risk_points").cast("string"),
        F.lit(" elasticity risk points. "), F.lit(NEXT_STEP))
    return context.select("anomaly_rank", narrative.alias("narrative"),
                          ratio_t.alias("ratio_text"), base_t.alias("baseline_text"))


def latest_attempts(narratives: DataFrame) -> DataFrame:
    """Per (NPI, code): the latest succeeded attempt with text, latest failed and latest
    unavailable attempt; latest means greatest created_at, then greatest narrative_id."""
    def latest(cond: Column, *fields: str) -> Column:
        order = [F.col("created_at"), F.col("narrative_id")]
        return F.max(F.when(cond, F.struct(*order, *[F.col(f) for f in fields])))
    status = F.col("status")
    return (narratives.groupBy("rndrg_npi", "hcpcs_cd")
            .agg(latest((status == "succeeded") & F.col("narrative").isNotNull(),
                        "model", "narrative").alias("ok"),
                 latest(status == "failed", "model", "reason").alias("failed"),
                 latest(status == "unavailable", "reason").alias("unavailable")))


def narrative_requests(context: DataFrame, narratives: DataFrame) -> DataFrame:
    """Each (NPI, code) with anomalies but no usable external narrative, with its audit context.

    One narrative serves all anomalies of a pair; the context is that of the first in rank.
    """
    fields = ["anomaly_rank", "provider", "procedure", "billing_metrics", "risk_assessment"]
    pairs = (context.groupBy(F.col("provider.npi").alias("rndrg_npi"), F.col("procedure.hcpcs_code").alias("hcpcs_cd"))
             .agg(F.min(F.struct(*fields)).alias("first"), F.count(F.lit(1)).alias("anomaly_lines")))
    usable = (F.col("status") == "succeeded") & F.col("narrative").isNotNull()
    tried = narratives.groupBy("rndrg_npi", "hcpcs_cd").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("created_at", "narrative_id", "status")).alias("last"),
        F.max(usable).alias("usable"))
    return (pairs.join(tried, ["rndrg_npi", "hcpcs_cd"], "left").where(~F.coalesce("usable", F.lit(False)))
            .select("rndrg_npi", "hcpcs_cd", "first.anomaly_rank", "anomaly_lines",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last.status").alias("last_status"), F.to_json("first").alias("request")))


def narrative_provenance(ranked: DataFrame, fallback: DataFrame, narratives: DataFrame | None,
                         use_external: bool = True) -> DataFrame:
    """The chosen narrative per ranked anomaly and where it came from."""
    base = ranked.select("anomaly_rank", "rndrg_npi", "hcpcs_cd").join(
        fallback.select("anomaly_rank", F.col("narrative").alias("fallback")), "anomaly_rank")
    if not use_external or narratives is None:
        reason = ("external narratives not requested" if not use_external
                  else "no external narratives supplied")
        return base.select(
            "anomaly_rank", F.lit(NARRATIVE_SOURCE_FALLBACK).alias("source"),
            F.lit(use_external).alias("ai_requested"), F.lit(False).alias("ai_attempted"),
            F.lit(False).alias("ai_success"), F.lit("N/A").alias("model"),
            F.lit(None).cast("bigint").alias("narrative_id"),
            F.col("fallback").alias("narrative"), F.lit(reason).alias("reason"))
    attempts = latest_attempts(narratives)
    joined = base.join(attempts, on=["rndrg_npi", "hcpcs_cd"], how="left")
    ok = F.col("ok").isNotNull()
    failed = F.col("failed").isNotNull()
    return joined.select(
        "anomaly_rank",
        F.when(ok, F.lit(NARRATIVE_SOURCE_EXTERNAL)).otherwise(F.lit(NARRATIVE_SOURCE_FALLBACK))
        .alias("source"),
        F.lit(True).alias("ai_requested"),
        (ok | failed).alias("ai_attempted"),
        ok.alias("ai_success"),
        F.coalesce(F.when(ok, F.col("ok.model")).when(failed, F.col("failed.model")),
                   F.lit("N/A")).alias("model"),
        F.when(ok, F.col("ok.narrative_id")).when(failed, F.col("failed.narrative_id"))
        .otherwise(F.col("unavailable.narrative_id")).alias("narrative_id"),
        F.when(ok, F.col("ok.narrative")).otherwise(F.col("fallback")).alias("narrative"),
        F.when(ok, F.lit("external narrative succeeded"))
        .when(failed, F.concat(F.lit("external narrative failed: "),
                               F.coalesce(F.col("failed.reason"), F.lit("no reason given"))))
        .when(F.col("unavailable").isNotNull(),
              F.concat(F.lit("external narrative unavailable: "),
                       F.coalesce(F.col("unavailable.reason"), F.lit("no reason given"))))
        .otherwise(F.lit("no external narrative attempt")).alias("reason"))


def _provider_name() -> Column:
    return full_name(F.col("rndrg_prvdr_first_name"), F.col("rndrg_prvdr_last_org_name"))


def _ratios_text() -> Column:
    return F.concat(F.lit("Provider "), ratio_text(F.col(RATIO)), F.lit(" | Peer "),
                    ratio_text(F.col(BASELINE)), F.lit(" | Peer Rows "), count_text(F.col(PEERS)))


def _amounts_text() -> Column:
    return F.concat(F.lit("Submitted $"), money_text(F.col("avg_srvc_smtd_chrg")),
                    F.lit(" | Allowed $"), money_text(F.col("avg_medcr_alwd_amt")))


def anomaly_summaries(top: DataFrame, config: RuleConfig = RuleConfig()) -> DataFrame:
    """A plain-text summary per top anomaly."""
    position = F.concat(F.col("anomaly_rank").cast("string"), F.lit("/"),
                        F.col("anomaly_total").cast("string"))
    tier = risk_tier(config)
    action = (F.when(tier == "HIGH", F.lit("Action: escalate for a claim-level review."))
              .otherwise(F.lit("Action: review the charges against the peer baseline.")))
    summary = F.concat_ws(
        "\n",
        F.concat(F.lit("Anomaly "), position, F.lit(" [tier "), tier, F.lit("]")),
        F.concat(F.lit("Provider: "), F.coalesce(_provider_name(), F.lit("N/A")),
                 F.lit(" (NPI "), F.col("rndrg_npi"), F.lit(")")),
        F.concat(F.lit("Specialty: "), F.coalesce(F.col("rndrg_prvdr_type"), F.lit("N/A")),
                 F.lit(" | HCPCS: "), F.col("hcpcs_cd")),
        _ratios_text(), _amounts_text(), action)
    return top.select("anomaly_rank", position.alias("position_text"),
                      _provider_name().alias("provider_name"), _ratios_text().alias("ratios_text"),
                      _amounts_text().alias("amounts_text"), summary.alias("summary"))


def memo_fields(top: DataFrame, provenance: DataFrame) -> DataFrame:
    """The thirteen labelled fields of each top anomaly's memo, Latin-1 safe."""
    src = top.join(provenance.select("anomaly_rank", "source", "ai_attempted", "ai_success"),
                   "anomaly_rank", "left")
    fields = [
        ("NPI", F.col("rndrg_npi")),
        ("Provider Name", F.coalesce(_provider_name(), F.lit("N/A"))),
        ("Specialty", F.coalesce(F.col("rndrg_prvdr_type"), F.lit("N/A"))),
        ("HCPCS", F.col("hcpcs_cd")),
        ("Avg Submitted Charge", F.concat(F.lit("$"), money_text(F.col("avg_srvc_smtd_chrg")))),
        ("Avg Allowed Amount", F.concat(F.lit("$"), money_text(F.col("avg_medcr_alwd_amt")))),
        ("Provider Markup Ratio", ratio_text(F.col(RATIO))),
        ("Peer Group Baseline", ratio_text(F.col(BASELINE))),
        ("Peer Group Size", F.concat(grouped_count_text(F.col(PEERS)), F.lit(" service lines"))),
        ("Elasticity Risk Points", F.concat(F.col("elasticity_risk_points").cast("string"),
                                            F.lit(" / "),
                                            F.col("elasticity_risk_points").cast("string"))),
        ("Narrative Source", F.when(F.col("source") == NARRATIVE_SOURCE_EXTERNAL,
                                    F.lit("AI GENERATED")).otherwise(F.lit("BENCHMARK-BASED"))),
        ("AI Attempted", yes_no(F.coalesce(F.col("ai_attempted"), F.lit(False)))),
        ("AI Success", yes_no(F.coalesce(F.col("ai_success"), F.lit(False)))),
    ]
    entries = F.array(*[F.struct(F.lit(i + 1).alias("field_order"), F.lit(label).alias("field"),
                                 latin1_safe(value).alias("value"))
                        for i, (label, value) in enumerate(fields)])
    return src.select("anomaly_rank", F.explode(entries).alias("f")).select(
        "anomaly_rank", F.col("f.field_order").cast("int").alias("field_order"),
        "f.field", "f.value")


def memo_ids(top: DataFrame, codes: tuple[str, ...] | None, run_time: dt.datetime) -> DataFrame:
    """Memo identifier per top anomaly: scope tag, run stamp and a rank of two digits or more."""
    stamp = memo_stamp(F.lit(run_time.replace(tzinfo=None)).cast("timestamp_ntz"))
    memo_id = F.concat_ws("-", F.lit(scope_tag(codes)), stamp, rank_text(F.col("anomaly_rank")))
    return top.select("anomaly_rank", memo_id.alias("memo_id"))


def memo_documents(top: DataFrame, fields: DataFrame, provenance: DataFrame, ids: DataFrame,
                   run_time: dt.datetime, config: RuleConfig = RuleConfig()) -> DataFrame:
    """One Latin-1 memo text per top anomaly: title and date, provider, billing against
    peers, risk, narrative with provenance, and the fixed recommended actions."""
    labelled = (fields.groupBy("anomaly_rank")
                .agg(F.sort_array(F.collect_list(F.struct("field_order", "field", "value")))
                     .alias("fields")))
    field_lines = F.array_join(F.transform(
        "fields", lambda f: F.concat(f["field"], F.lit(": "), f["value"])), "\n")
    prov = provenance.select("anomaly_rank", "source", "model", "reason", "narrative")
    doc = (top.select("anomaly_rank", "rndrg_npi", "hcpcs_cd", RATIO, BASELINE,
                      "elasticity_risk_points")
           .join(labelled, "anomaly_rank").join(prov, "anomaly_rank").join(ids, "anomaly_rank"))
    actions = "\n".join(f"{i + 1}. {a}" for i, a in enumerate(RECOMMENDED_ACTIONS))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("AUDIT MEMO "), F.col("memo_id")),
        F.lit(f"Date: {run_time.strftime('%Y-%m-%d %H:%M')}"),
        F.lit(""), F.lit("PROVIDER, BILLING AGAINST PEERS AND RISK"), field_lines,
        F.concat(F.lit("Risk Tier: "), risk_tier(config)),
        F.lit(""), F.lit("NARRATIVE"), F.col("narrative"),
        F.concat(F.lit("Narrative provenance: source "), F.col("source"), F.lit(", model "),
                 F.col("model"), F.lit(", "), F.col("reason")),
        F.lit(""), F.lit("RECOMMENDED ACTIONS"), F.lit(actions))
    return doc.select("memo_id", F.col("anomaly_rank").cast("int").alias("anomaly_rank"),
                      "rndrg_npi", "hcpcs_cd", F.col("source").alias("narrative_source"),
                      latin1_safe(text).alias("memo_text"))
