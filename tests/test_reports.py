"""Narratives, provenance, memo fields and the memo batch on anomalies built by the tests."""

import datetime as dt
import os

import pytest
from builders import raw_rows, write_root
from peerscope.operators import reports as rp
from peerscope.plans import reporting
from peerscope.plans.core import ScopeModel
from peerscope.sources.memo_files import write_memo_files

RUN = dt.datetime(2026, 3, 4, 15, 7)


def flagged_root(spark, folder, narratives):
    rows = [dict(npi=f"10000000{i:02d}", sub="200.50", alw="100.25") for i in range(9)]
    # A made-up provider name with characters beyond Latin-1.
    rows.append(dict(npi="1000000099", sub="401.00", alw="100.25", last="O’Brien — Clinic",
                     first=None, code="G0001"))
    return write_root(spark, folder, raw_rows(spark, rows),
                      audit_narratives=narratives)


def narratives_of(spark, rows):
    return spark.createDataFrame(rows, "narrative_id bigint, rndrg_npi string, hcpcs_cd string, "
                                       "status string, model string, reason string, "
                                       "narrative string, created_at timestamp")


def test_fallback_narrative_states_every_fact(spark, scratch):
    root = flagged_root(spark, f"{scratch}/r", narratives_of(spark, []))
    row = reporting.deterministic_narratives(spark, root).first()
    assert (row.ratio_text, row.baseline_text) == ("4.00x", "2.20x")
    for part in ("1000000099", "Cardiology", "G0001", "4.00x", "2.20x", " 10 ", "HIGH", "35",
                 rp.NEXT_STEP):
        assert part in row.narrative


def test_provenance_prefers_latest_success_then_failure(spark, scratch):
    t = dt.datetime(2026, 2, 1)
    # Made-up attempts of an external narrative service.
    attempts = narratives_of(spark, [
        (1, "1000000099", "G0001", "failed", "m-old", "timeout", None, t),
        (2, "1000000099", "G0001", "succeeded", "m-a", None, "first “text”", t),
        (3, "1000000099", "G0001", "succeeded", "m-b", None, "second text", t),
        (4, "1000000099", "G0001", "succeeded", "m-c", None, None, t + dt.timedelta(days=1)),
    ])
    root = flagged_root(spark, f"{scratch}/r", attempts)
    p = reporting.narrative_provenance(spark, root).first()
    assert (p.source, p.ai_attempted, p.ai_success, p.model, p.narrative_id, p.narrative) == \
        ("ai", True, True, "m-b", 3, "second text")
    off = reporting.narrative_provenance(spark, root, use_external=False).first()
    assert (off.source, off.ai_requested, off.ai_attempted, off.model, off.narrative_id) == \
        ("benchmark", False, False, "N/A", None)


def test_provenance_after_a_failed_attempt(spark, scratch):
    t = dt.datetime(2026, 2, 1)
    attempts = narratives_of(spark, [
        (7, "1000000099", "G0001", "failed", None, "quota", None, t),
        (8, "1000000099", "G0001", "unavailable", None, "offline", None, t),
    ])
    root = flagged_root(spark, f"{scratch}/r", attempts)
    p = reporting.narrative_provenance(spark, root).first()
    assert (p.source, p.ai_attempted, p.ai_success, p.model, p.narrative_id) == \
        ("benchmark", True, False, "N/A", 7)
    assert "quota" in p.reason


def test_memo_fields_and_batch(spark, scratch):
    root = flagged_root(spark, f"{scratch}/r", narratives_of(spark, []))
    fields = {r.field: r.value for r in reporting.memo_documents(spark, root).collect()}
    assert fields["Provider Name"] == "O'Brien - Clinic"
    assert fields["Peer Group Size"] == "10 service lines"
    assert fields["Elasticity Risk Points"] == "35 / 35"
    assert fields["Narrative Source"] == "BENCHMARK-BASED"
    memos = reporting.write_memo_batch(spark, root, f"{scratch}/out", run_time=RUN).collect()
    assert [m.memo_id for m in memos] == ["FL-GA-2026-03-04-307PM-01"]
    path = os.path.join(scratch, "out", "files", "FL-GA-2026-03-04-307PM-01.txt")
    text = open(path, "rb").read().decode("latin-1")
    assert "O'Brien - Clinic" in text and "RECOMMENDED ACTIONS" in text


def test_memos_need_a_folder_that_can_be_written(spark, scratch):
    memos = spark.createDataFrame([("m1", "text")], "memo_id string, memo_text string")
    with pytest.raises(Exception):
        write_memo_files(memos, "nowhere://host/memos").collect()
    assert not os.path.exists("nowhere:")
    row = write_memo_files(memos, f"file://{scratch}/memos").first()
    assert (row.bytes, open(row.file_path).read()) == (4, "text")


def test_no_anomalies_give_no_memos(spark, scratch):
    root = write_root(spark, f"{scratch}/r", raw_rows(spark, [dict()]),
                      audit_narratives=narratives_of(spark, []))
    assert reporting.write_memo_batch(spark, root, f"{scratch}/out", run_time=RUN).count() == 0
    assert not os.path.exists(os.path.join(scratch, "out", "files")) or \
        os.listdir(os.path.join(scratch, "out", "files")) == []
    assert ScopeModel(spark, root).markup.count() == 0


def test_audit_context_nests_every_ranked_anomaly(spark, sf001):
    ranked = {r.anomaly_rank: r for r in reporting.ranked_markup_anomalies(spark, sf001).collect()}
    contexts = reporting.audit_context(spark, sf001).collect()
    assert len(contexts) == len(ranked)
    for c in contexts:
        r = ranked[c.anomaly_rank]
        assert (c.provider.npi, c.provider.first_name, c.provider.last_name_or_org,
                c.provider.specialty) == (r.rndrg_npi, r.rndrg_prvdr_first_name,
                                          r.rndrg_prvdr_last_org_name, r.rndrg_prvdr_type)
        assert c.procedure.hcpcs_code == r.hcpcs_cd
        b = c.billing_metrics
        assert (b.avg_submitted_charge_usd, b.avg_medicare_allowed_amt_usd,
                b.provider_markup_ratio, b.peer_group_markup_baseline,
                b.peer_group_size_service_lines) == (r.avg_srvc_smtd_chrg, r.avg_medcr_alwd_amt,
                                                     r.provider_markup_ratio,
                                                     r.peer_group_markup_baseline,
                                                     r.peer_group_row_count)
        assert c.risk_assessment.elasticity_risk_points == 35
        assert c.risk_assessment.risk_tier in ("MEDIUM", "HIGH")


def test_summaries_use_the_printed_formats(spark, sf001):
    top = {r.anomaly_rank: r for r in reporting.top_anomalies(spark, sf001).collect()}
    for s in reporting.anomaly_summaries(spark, sf001).collect():
        t = top[s.anomaly_rank]
        assert s.position_text == f"{t.anomaly_rank}/{t.anomaly_total}"
        assert s.ratios_text == (f"Provider {t.provider_markup_ratio:.2f}x | Peer "
                                 f"{t.peer_group_markup_baseline:.2f}x | Peer Rows "
                                 f"{t.peer_group_row_count}")
        assert s.amounts_text == (f"Submitted ${t.avg_srvc_smtd_chrg:,.2f} | Allowed "
                                  f"${t.avg_medcr_alwd_amt:,.2f}")
        name = " ".join(p for p in (t.rndrg_prvdr_first_name, t.rndrg_prvdr_last_org_name) if p)
        assert s.provider_name == (name or None)
        for part in (s.position_text, t.rndrg_npi, t.hcpcs_cd, s.ratios_text, s.amounts_text):
            assert part in s.summary
