"""Standardization of resolved extract rows into typed, scoped service lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.functions.cleaning import (clean_state, clean_text, is_blank, is_malformed,
                                          parse_number)
from peerscope.sources.extracts import CANONICAL_COLUMNS, EXTRACT_TABLES

STATE = "rndrg_prvdr_state_abrvtn"
TEXT_COLUMNS = (
    "rndrg_npi", "rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name", "rndrg_prvdr_crdntl",
    "rndrg_prvdr_type", "hcpcs_cd", "hcpcs_desc", "rndrg_prvdr_zip5", STATE, "place_of_srvc",
)
# Numeric canonical columns and the type each parses to.
NUMERIC_COLUMNS = {
    "tot_benes": "int",
    "tot_srvcs": "double",
    "avg_srvc_smtd_chrg": "double",
    "avg_medcr_alwd_amt": "double",
    "avg_medcr_pymt_amt": "double",
}
LINE_COLUMNS = CANONICAL_COLUMNS
# A line needs all three to be loaded.
KEY_COLUMNS = ("rndrg_npi", "hcpcs_cd", "rndrg_prvdr_zip5")


def _clean_text_column(name: str) -> Column:
    return (clean_state(name) if name == STATE else clean_text(name)).alias(name)


def cleaned_text(resolved: DataFrame) -> DataFrame:
    """source_table and the ten cleaned text columns of every resolved row."""
    return resolved.select("source_table", *[_clean_text_column(c) for c in TEXT_COLUMNS])


def parsed_numbers(resolved: DataFrame, strict: bool = False) -> DataFrame:
    """source_table and the five parsed numeric columns of every resolved row."""
    return resolved.select(
        "source_table",
        *[parse_number(c, kind, strict, c).alias(c) for c, kind in NUMERIC_COLUMNS.items()])


def cleaned(resolved: DataFrame, strict: bool = False) -> DataFrame:
    """Every resolved row with text cleaned and numbers parsed, provenance kept."""
    exprs = []
    for c in CANONICAL_COLUMNS:
        if c in NUMERIC_COLUMNS:
            exprs.append(parse_number(c, NUMERIC_COLUMNS[c], strict, c).alias(c))
        else:
            exprs.append(_clean_text_column(c))
    extra = [c for c in resolved.columns if c not in CANONICAL_COLUMNS]
    return resolved.select(*extra, *exprs)


def in_scope(codes: tuple[str, ...]) -> Column:
    return F.coalesce(F.col(STATE).isin(list(codes)), F.lit(False))


def has_keys() -> Column:
    cond = F.lit(True)
    for k in KEY_COLUMNS:
        cond = cond & F.col(k).isNotNull()
    return cond


def standardize(resolved: DataFrame, codes: tuple[str, ...], strict: bool = False,
                keep: tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Standardized lines of a scope: cleaned, parsed, in scope and with all keys.

    Every kept input row gives one line; repeated rows and re-sent lines stay.  Strict
    mode first parses all rows and fails if any, kept or not, has a malformed number.  In
    lenient mode the raw key and state columns are first required to be non-NULL (implied by
    the cleaned-key filter); Parquet scans receive that predicate.
    """
    if strict:
        # Needs every parsed number of every row, which no later filter can spare.
        cleaned(resolved, strict).agg(*[F.max(c) for c in NUMERIC_COLUMNS]).collect()
    else:
        present = F.lit(True)
        for k in (*KEY_COLUMNS, STATE):
            present = present & F.col(k).isNotNull()
        resolved = resolved.where(present)
    rows = cleaned(resolved, strict)
    return rows.where(in_scope(codes) & has_keys()).select(*LINE_COLUMNS, *keep)


def state_census(resolved: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Rows per cleaned state value (NULL is one value) and whether the scope keeps it."""
    return (resolved.select(clean_state(STATE).alias(STATE))
            .groupBy(STATE).agg(F.count(F.lit(1)).alias("row_count"))
            .select(STATE, "row_count", in_scope(codes).alias("in_scope")))


def malformed_counts(resolved: DataFrame) -> DataFrame:
    """Per table and numeric column: rows, non-blank values and malformed values."""
    tables = resolved.sparkSession.createDataFrame([(t,) for t in EXTRACT_TABLES], "source_table string")
    zeros = tables.select("source_table", F.explode(F.array(*[F.lit(c) for c in NUMERIC_COLUMNS])).alias("column_name"))
    stacked = resolved.select(
        "source_table",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     (~is_blank(c)).cast("int").alias("nonblank"),
                     is_malformed(c, kind).cast("int").alias("malformed"))
            for c, kind in NUMERIC_COLUMNS.items()])).alias("v"))
    counts = (stacked.groupBy("source_table", F.col("v.column_name").alias("column_name"))
              .agg(F.count(F.lit(1)).alias("total_rows"),
                   F.sum("v.nonblank").cast("bigint").alias("nonblank"),
                   F.sum("v.malformed").cast("bigint").alias("malformed")))
    # An empty extract has its rows too, with zero counts.
    return zeros.join(counts, ["source_table", "column_name"], "full").fillna(0)


def malformed_in_row() -> Column:
    """Number of malformed numeric values in a resolved row."""
    total = F.lit(0)
    for c, kind in NUMERIC_COLUMNS.items():
        total = total + is_malformed(c, kind).cast("int")
    return total


def rejection_reason(codes: tuple[str, ...]) -> Column:
    """Why the load drops or partly nulls a resolved row, NULL when it keeps it whole."""
    state = clean_state(STATE)
    keys_missing = (clean_text("rndrg_npi").isNull() | clean_text("hcpcs_cd").isNull()
                    | clean_text("rndrg_prvdr_zip5").isNull())
    return (F.when(~F.coalesce(state.isin(list(codes)), F.lit(False)), F.lit("out_of_scope"))
            .when(keys_missing, F.lit("missing_key"))
            .when(malformed_in_row() > 0, F.lit("malformed_number")))


def rejected_rows(resolved: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Quarantine: every resolved row dropped or partly nulled by the load, with the reason."""
    return (resolved.select(
        "source_table", "src_file",
        clean_text("rndrg_npi").alias("rndrg_npi"),
        clean_text("hcpcs_cd").alias("hcpcs_cd"),
        clean_state(STATE).alias(STATE),
        rejection_reason(codes).alias("reason"))
        .where(F.col("reason").isNotNull()))
