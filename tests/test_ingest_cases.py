"""Header resolution, cleaning, parsing and scope rules on rows built by the tests."""

import datetime as dt

import pytest

from builders import raw_rows
from peerscope.functions.text import latin1_safe
from peerscope.operators import reports as rp
from peerscope.operators.scope import ScopeError, parse_scope, scope_guard
from peerscope.operators.standardize import (cleaned_text, malformed_counts, parsed_numbers,
                                             standardize, state_census)
from peerscope.sources.extracts import MissingHeaderError, resolve_headers
from pyspark.errors import PySparkException
from pyspark.sql import functions as F


def test_first_present_header_wins_without_row_fallback(spark):
    df = spark.createDataFrame([(None, "1000000001", "99213", "00501", "FL")],
                               "rndrng_npi string, RNDRG_NPI string, hcpcs_cd string, "
                               "rndrg_prvdr_zip5 string, rndrg_prvdr_state_abrvtn string")
    row = resolve_headers(df, "t").first()
    assert row.rndrg_npi is None
    assert row.rndrg_prvdr_crdntl is None


def test_missing_key_header_is_an_error(spark):
    df = spark.createDataFrame([("99213", "00501", "FL")],
                               "hcpcs_cd string, rndrg_prvdr_zip5 string, "
                               "rndrg_prvdr_state_abrvtn string")
    with pytest.raises(MissingHeaderError):
        resolve_headers(df, "t")


def test_text_cleaning_trims_spaces_only_and_upper_cases_state(spark):
    raw = raw_rows(spark, [dict(last="  Café, LLC  ", first="   ", state=" fl ", zip=" 00501",
                                desc="\tTab kept\t")])
    r = cleaned_text(resolve_headers(raw, "t")).first()
    assert (r.rndrg_prvdr_last_org_name, r.rndrg_prvdr_first_name,
            r.rndrg_prvdr_state_abrvtn, r.rndrg_prvdr_zip5, r.hcpcs_desc) == \
        ("Café, LLC", None, "FL", "00501", "\tTab kept\t")


def test_numbers_parse_separators_and_reject_malformed(spark):
    raw = raw_rows(spark, [
        dict(benes="1,204", srv=" 1,234.50 ", sub="-3.10", alw="", pay="$5.00"),
        dict(benes="12.0", srv="NaN", sub="Infinity", alw="1.2.3", pay="<11"),
        dict(benes="-", srv=".5", sub="7.", alw="abc", pay=None),
    ])
    rows = parsed_numbers(resolve_headers(raw, "t")).collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1204, 1234.5, -3.1, None, None),
        (None, None, None, None, None),
        (None, 0.5, 7.0, None, None),
    ]


def test_strict_mode_fails_on_a_malformed_number(spark):
    raw = raw_rows(spark, [dict(sub="$5")])
    with pytest.raises(PySparkException):
        parsed_numbers(resolve_headers(raw, "t"), strict=True).collect()


def test_malformed_counts(spark):
    raw = raw_rows(spark, [dict(benes="12.0", sub=" ", alw="abc"), dict(benes="3")])
    counts = {r.column_name: (r.total_rows, r.nonblank, r.malformed)
              for r in malformed_counts(resolve_headers(raw, "t")).collect()}
    assert counts["tot_benes"] == (2, 2, 1)
    assert counts["avg_srvc_smtd_chrg"] == (2, 1, 0)
    assert counts["avg_medcr_alwd_amt"] == (2, 2, 1)


def test_scope_parsing():
    assert parse_scope("fl, GA, fl") == ("FL", "GA")
    for bad in ("F1", "", " , ", "FL, GA, NC", "FLA"):
        with pytest.raises(ScopeError):
            parse_scope(bad)


def test_scope_guard_is_order_sensitive(spark):
    meta = spark.createDataFrame([("state_filters", "FL,GA"), ("state_filter", "GA")],
                                 "key string, value string")
    assert scope_guard(meta, "GA, FL").first().allowed is False
    row = scope_guard(meta, "fl,ga").first()
    assert (row.requested_scope, row.recorded_scope, row.allowed, row.scope_tag) == \
        ("FL,GA", "FL,GA", True, "FL-GA")
    empty = spark.createDataFrame([("schema_version", "3")], "key string, value string")
    assert scope_guard(empty, "NC").first().allowed is True


def test_standardize_keeps_repeats_and_drops_out_of_scope_and_keyless(spark):
    rows = [dict(), dict(), dict(state="nc"), dict(state="F1"), dict(zip=" "), dict(npi=None)]
    lines = standardize(resolve_headers(raw_rows(spark, rows), "t"), ("FL", "GA"))
    assert lines.count() == 2
    census = {r.rndrg_prvdr_state_abrvtn: (r.row_count, r.in_scope)
              for r in state_census(resolve_headers(raw_rows(spark, rows), "t"),
                                    ("FL", "GA")).collect()}
    assert census == {"FL": (4, True), "NC": (1, False), "F1": (1, False)}


def test_latin1_mapping(spark):
    df = spark.createDataFrame([("é—’‘€",), ("a😀b",), (None,)], "t string")
    out = [r[0] for r in df.select(latin1_safe(F.col("t"))).collect()]
    assert out == ["é-'??", "a?b", None]


def test_memo_ids_use_a_twelve_hour_stamp_and_uncut_rank(spark):
    top = spark.createDataFrame([(1,), (100,)], "anomaly_rank bigint")
    ids = rp.memo_ids(top, ("FL", "GA"), dt.datetime(2026, 3, 4, 0, 7))
    assert sorted(r.memo_id for r in ids.collect()) == [
        "FL-GA-2026-03-04-1207AM-01", "FL-GA-2026-03-04-1207AM-100"]
    pm = rp.memo_ids(top, None, dt.datetime(2026, 3, 4, 15, 7)).first().memo_id
    assert pm == "STATE-UNK-2026-03-04-307PM-01"
