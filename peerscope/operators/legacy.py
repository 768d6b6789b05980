"""Legacy column identifiers of stored warehouse objects and their canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Legacy identifier -> canonical identifier, compared as whole names, case included.
LEGACY_TO_CANONICAL = {
    "Rndrng_Npi": "Rndrg_Npi",
    "Rndrng_Prvdr_Last_Org_Name": "Rndrg_Prvdr_Last_Org_Name",
    "Rndrng_Prvdr_First_Name": "Rndrg_Prvdr_First_Name",
    "Rndrng_Prvdr_Crdntl": "Rndrg_Prvdr_Crdntl",
    "Rndrng_Prvdr_Crdntls": "Rndrg_Prvdr_Crdntl",
    "Rndrng_Prvdr_Type": "Rndrg_Prvdr_Type",
    "Rndrng_Prvdr_Zip5": "Rndrg_Prvdr_Zip5",
    "Rndrng_Prvdr_State_Abrvtn": "Rndrg_Prvdr_State_Abrvtn",
}


def legacy_columns(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """Catalog columns (table_name, column_name) still named with a legacy identifier."""
    mapping = spark.createDataFrame(list(LEGACY_TO_CANONICAL.items()),
                                    "legacy_name string, canonical_name string")
    return (catalog.select("table_name", F.col("column_name").alias("legacy_name")).distinct()
            .join(F.broadcast(mapping), on="legacy_name")
            .select("table_name", "legacy_name", "canonical_name"))


def rename_legacy(df: DataFrame) -> DataFrame:
    """A table with its legacy column names replaced by canonical ones."""
    renames = {c: LEGACY_TO_CANONICAL[c] for c in df.columns if c in LEGACY_TO_CANONICAL}
    return df.withColumnsRenamed(renames) if renames else df
