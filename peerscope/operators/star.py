"""Star-schema builders: provider, procedure and geography dimensions and the fact table.

Dimension attributes are picked deterministically (the smallest value or tuple), so a
rebuild never depends on which partition delivered a row first.  Each builder first
deduplicates (key, attributes) with a hash aggregate, which collapses a heavily repeated
key map-side; only the few surviving variants reach the min-per-key step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NPI = "rndrg_npi"
HCPCS = "hcpcs_cd"
ZIP = "rndrg_prvdr_zip5"
PROVIDER_ATTRS = ("rndrg_prvdr_last_org_name", "rndrg_prvdr_first_name",
                  "rndrg_prvdr_crdntl", "rndrg_prvdr_type")
PROVIDER_COLUMNS = (NPI, *PROVIDER_ATTRS)
FACT_MEASURES = ("place_of_srvc", "tot_benes", "tot_srvcs", "avg_srvc_smtd_chrg",
                 "avg_medcr_alwd_amt", "avg_medcr_pymt_amt")
FACT_COLUMNS = (NPI, HCPCS, ZIP, *FACT_MEASURES)


def _variants(df: DataFrame, keys: list[str], attrs: tuple[str, ...]) -> DataFrame:
    """Distinct (key, attributes) rows by a hash aggregate.

    The row count is carried into the following min (as a last field that never decides,
    the variants being distinct); an unused count would let the optimizer drop this step
    as redundant, and the min would then sort every input row instead of the variants.
    """
    return df.groupBy(*keys, *attrs).agg(F.count(F.lit(1)).alias("_rows"))


def smallest_tuple(key: str | list[str], attrs: tuple[str, ...], df: DataFrame) -> DataFrame:
    """One row per key holding the attribute tuple that is smallest field by field.

    NULL sorts after every value (each field is preceded by its NULL flag); strings
    compare by code point.  Attributes always come together from one input row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    variants = _variants(df, keys, attrs)
    order = []
    for a in attrs:
        order += [F.col(a).isNull().alias(f"{a}__null"), F.col(a).alias(a)]
    order.append(F.col("_rows"))
    best = variants.groupBy(*keys).agg(F.min(F.struct(*order)).alias("best"))
    return best.select(*keys, *[F.col(f"best.{a}").alias(a) for a in attrs])


def dim_providers(lines: DataFrame) -> DataFrame:
    """One deterministic attribute row per NPI."""
    return smallest_tuple(NPI, PROVIDER_ATTRS, lines)


def dim_procedures(lines: DataFrame) -> DataFrame:
    """One description per procedure code: the smallest, NULL only when all are NULL."""
    best = (_variants(lines, [HCPCS], ("hcpcs_desc",))
            .groupBy(HCPCS).agg(F.min(F.struct(F.col("hcpcs_desc").isNull().alias("null"),
                                               "hcpcs_desc", "_rows")).alias("best")))
    return best.select(HCPCS, F.col("best.hcpcs_desc").alias("hcpcs_desc"))


def dim_geography(lines: DataFrame) -> DataFrame:
    """One state per five-digit ZIP: the smallest state among its lines."""
    state = "rndrg_prvdr_state_abrvtn"
    best = (_variants(lines, [ZIP], (state,))
            .groupBy(ZIP).agg(F.min(F.struct(F.col(state).isNull().alias("null"), state,
                                             "_rows")).alias("best")))
    return best.select(ZIP, F.col(f"best.{state}").alias(state))


def fact_services(lines: DataFrame) -> DataFrame:
    """The nine fact columns of every line, repeats kept, with a run-unique surrogate id."""
    return lines.select(F.monotonically_increasing_id().alias("fact_id"), *FACT_COLUMNS)


def provider_versions(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of each provider's attributes, with the time from and until which it held.

    ``history`` has the versions so far (attributes and valid_from, NULL if unknown), ``arrivals``
    one attribute row per provider and delivery time, also as valid_from.  A row that differs
    from the one before it opens a version; NULL equals NULL.  Adding deliveries one by one, in
    time order, gives the same as adding all at once.
    """
    columns = [*PROVIDER_COLUMNS, "valid_from"]
    known = F.struct(*PROVIDER_ATTRS)
    order = Window.partitionBy(NPI).orderBy(F.asc_nulls_first("valid_from"), "_new")
    rows = (history.select(*columns, F.lit(0).alias("_new")).unionByName(arrivals.select(*columns, F.lit(1).alias("_new")))
            .withColumns({"_before": F.lag(known).over(order), "_place": F.row_number().over(order)}))
    opened = rows.where((F.col("_place") == 1) | ~known.eqNullSafe(F.col("_before")))
    return opened.select(
        NPI, F.row_number().over(order).alias("version"), *PROVIDER_ATTRS, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"))


def merge_insert_if_absent(stored: DataFrame, incoming: DataFrame, key: str = NPI) -> DataFrame:
    """Stored rows unchanged plus incoming rows whose key is not stored (no deletes)."""
    new_rows = incoming.join(stored.select(key), on=key, how="left_anti")
    return stored.unionByName(new_rows.select(*stored.columns))
