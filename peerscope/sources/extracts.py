"""Readers for delivered extracts and the side tables of a data folder.

A data folder holds one Parquet dataset per table, ``<root>/<table>.parquet``.  Extract
tables keep every value as the string delivered in the CSV; their header spelling and
case vary by layout, which ``resolve_headers`` maps to canonical names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLE = "provider_service_raw"
LEGACY_TABLE = "provider_service_legacy"
EXTRACT_TABLES = (RAW_TABLE, LEGACY_TABLE)

# Canonical column -> header candidates in order of preference.  The first candidate
# present in a layout (case ignored) supplies the column for every row of that layout.
HEADER_CANDIDATES: dict[str, tuple[str, ...]] = {
    "rndrg_npi": ("rndrng_npi", "rndrg_npi"),
    "rndrg_prvdr_last_org_name": ("rndrng_prvdr_last_org_name", "rndrg_prvdr_last_org_name"),
    "rndrg_prvdr_first_name": ("rndrng_prvdr_first_name", "rndrg_prvdr_first_name"),
    "rndrg_prvdr_crdntl": ("rndrng_prvdr_crdntls", "rndrg_prvdr_crdntl", "rndrg_prvdr_crdntls"),
    "rndrg_prvdr_type": ("rndrng_prvdr_type", "rndrg_prvdr_type"),
    "hcpcs_cd": ("hcpcs_cd",),
    "hcpcs_desc": ("hcpcs_desc",),
    "rndrg_prvdr_zip5": ("rndrng_prvdr_zip5", "rndrg_prvdr_zip5"),
    "rndrg_prvdr_state_abrvtn": ("rndrng_prvdr_state_abrvtn", "rndrg_prvdr_state_abrvtn"),
    "place_of_srvc": ("place_of_srvc",),
    "tot_benes": ("tot_benes",),
    "tot_srvcs": ("tot_srvcs",),
    "avg_srvc_smtd_chrg": ("avg_sbmtd_chrg", "avg_srvc_smtd_chrg"),
    "avg_medcr_alwd_amt": ("avg_mdcr_alowd_amt", "avg_medcr_alwd_amt"),
    "avg_medcr_pymt_amt": ("avg_mdcr_pymt_amt", "avg_medcr_pymt_amt"),
}
CANONICAL_COLUMNS = tuple(HEADER_CANDIDATES)
# Without these a layout would silently load nothing, so their absence is an error.
REQUIRED_HEADERS = ("rndrg_npi", "hcpcs_cd", "rndrg_prvdr_zip5", "rndrg_prvdr_state_abrvtn")
# Provenance columns carried through when a layout has them.
PROVENANCE_COLUMNS = ("src_file", "src_received_at")


class MissingHeaderError(ValueError):
    """A layout lacks a header the load cannot do without."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def header_choice(columns: list[str], canonical: str) -> str | None:
    """The actual header that supplies ``canonical`` in a layout, or None."""
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    for candidate in HEADER_CANDIDATES[canonical]:
        if candidate in by_lower:
            return by_lower[candidate]
    return None


def resolve_headers(df: DataFrame, source_table: str | None = None) -> DataFrame:
    """Project one layout onto the fifteen canonical string columns.

    The choice is made once per layout from its schema, not per row: a NULL in the chosen
    column stays NULL even if a later candidate has a value.  Missing optional headers
    give NULL columns; other headers are dropped.  ``source_table`` and provenance
    columns, when present, are kept in front and at the end.
    """
    columns = df.columns
    picked: list[Column] = []
    missing = []
    for canonical in CANONICAL_COLUMNS:
        hit = header_choice(columns, canonical)
        if hit is None:
            if canonical in REQUIRED_HEADERS:
                missing.append(canonical)
            picked.append(F.lit(None).cast("string").alias(canonical))
        else:
            picked.append(F.col(f"`{hit}`").cast("string").alias(canonical))
    if missing:
        label = source_table or "extract"
        raise MissingHeaderError(f"{label} has no header for {', '.join(missing)}")
    front = [F.lit(source_table).alias("source_table")] if source_table else []
    lower = {c.lower(): c for c in columns}
    back = [F.col(f"`{lower[p]}`").alias(p) for p in PROVENANCE_COLUMNS if p in lower]
    return df.select(*front, *picked, *back)


def read_resolved_extracts(spark: SparkSession, root: str,
                           tables: tuple[str, ...] = EXTRACT_TABLES) -> DataFrame:
    """Both extract layouts resolved to canonical columns and stacked, with source_table."""
    parts = [resolve_headers(read_table(spark, root, t), t) for t in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
