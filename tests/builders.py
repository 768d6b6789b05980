"""Small extract tables built inside tests; every value is made up for the test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_HEADERS = (
    "Rndrng_NPI", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name", "Rndrng_Prvdr_Crdntls",
    "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_Zip5", "Rndrng_Prvdr_Type", "HCPCS_Cd",
    "HCPCS_Desc", "Place_Of_Srvc", "Tot_Benes", "Tot_Srvcs", "Avg_Sbmtd_Chrg",
    "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt", "src_file",
)
SHORT = {
    "npi": "Rndrng_NPI", "last": "Rndrng_Prvdr_Last_Org_Name", "first": "Rndrng_Prvdr_First_Name",
    "cred": "Rndrng_Prvdr_Crdntls", "state": "Rndrng_Prvdr_State_Abrvtn",
    "zip": "Rndrng_Prvdr_Zip5", "spec": "Rndrng_Prvdr_Type", "code": "HCPCS_Cd",
    "desc": "HCPCS_Desc", "pos": "Place_Of_Srvc", "benes": "Tot_Benes", "srv": "Tot_Srvcs",
    "sub": "Avg_Sbmtd_Chrg", "alw": "Avg_Mdcr_Alowd_Amt", "pay": "Avg_Mdcr_Pymt_Amt",
    "file": "src_file",
}
DEFAULTS = {
    "npi": "1000000001", "last": "Doe", "first": "Ann", "cred": "MD", "state": "FL",
    "zip": "00501", "spec": "Cardiology", "code": "G0001", "desc": "Service G0001", "pos": "O",
    "benes": "11", "srv": "10", "sub": "100.00", "alw": "50.00", "pay": "40.00",
    "file": "landing/test.csv",
}


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw-layout extract from short-keyed dicts; missing keys take the defaults and a
    key mapped to None gives NULL."""
    data = []
    for r in rows:
        merged = {**DEFAULTS, **r}
        data.append(tuple(merged[k] for k in SHORT))
    schema = ", ".join(f"`{SHORT[k]}` string" for k in SHORT)
    return spark.createDataFrame(data, schema)


def write_root(spark: SparkSession, folder: str, raw: DataFrame,
               legacy: DataFrame | None = None, **side: DataFrame) -> str:
    """A data folder holding the given tables, for jobs that read a folder."""
    raw.write.parquet(f"{folder}/provider_service_raw.parquet")
    if legacy is None:
        legacy = spark.createDataFrame(
            [], "rndrng_npi string, rndrg_npi string, rndrg_prvdr_last_org_name string, "
                "rndrg_prvdr_first_name string, rndrg_prvdr_crdntls string, "
                "rndrg_prvdr_type string, hcpcs_cd string, rndrg_prvdr_zip5 string, "
                "rndrg_prvdr_state_abrvtn string, place_of_srvc string, tot_benes string, "
                "tot_srvcs string, avg_srvc_smtd_chrg string, avg_medcr_alwd_amt string, "
                "avg_medcr_pymt_amt string, src_file string")
    legacy.write.parquet(f"{folder}/provider_service_legacy.parquet")
    for name, df in side.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
