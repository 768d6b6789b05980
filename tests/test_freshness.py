import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peerscope.operators.scope import ScopeError, parse_scope
from peerscope.plans import audit, jobs


@pytest.fixture
def extracts(data_root, scratch):
    """A copy of the extracts whose tables are folders that can take more files."""
    for name in ("provider_service_raw", "provider_service_legacy"):
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet/first.parquet")
    for name in ("prior_providers", "prior_benchmarks", "landing_files"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def add_row(folder, **changes):
    """Write one more line without Spark, as another program would."""
    table = pq.read_table(f"{folder}/provider_service_raw.parquet/first.parquet")
    row = table.to_pylist()[0] | {"Rndrng_Prvdr_State_Abrvtn": "FL", "HCPCS_Cd": "99213", "Rndrng_Prvdr_Zip5": "33101",
                                  "Tot_Benes": "5", "Tot_Srvcs": "5", "Tot_Bene_Day_Srvcs": "5"} | changes
    pq.write_table(pa.Table.from_pylist([row], table.schema), f"{folder}/provider_service_raw.parquet/more.parquet")


def test_a_second_run_sees_files_that_arrived_in_between(spark, extracts):
    jobs.markup_anomalies(spark, extracts).count()
    assert jobs.dim_providers(spark, extracts).where("rndrg_npi = '1999999999'").count() == 0
    add_row(extracts, Rndrng_NPI="1999999999")
    jobs.markup_anomalies(spark, extracts).count()
    assert jobs.dim_providers(spark, extracts).where("rndrg_npi = '1999999999'").count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_an_amount_of_twenty_digits_is_counted(spark, extracts):
    add_row(extracts, Avg_Sbmtd_Chrg="12345678901234567890", Avg_Mdcr_Alowd_Amt="1.00")
    assert jobs.benchmarks_by_line(spark, extracts).count() > 0


def test_strict_mode_looks_at_rows_outside_the_scope(spark, extracts):
    add_row(extracts, Rndrng_Prvdr_State_Abrvtn="TX", Avg_Sbmtd_Chrg="$5")
    with pytest.raises(Exception):
        jobs.standardize(spark, extracts, strict=True).count()


def test_empty_extracts_keep_their_audit_rows(spark, extracts):
    for name in ("provider_service_raw", "provider_service_legacy"):
        path = f"{extracts}/{name}.parquet/first.parquet"
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert audit.malformed_values(spark, extracts).count() == 10
    assert audit.constraint_audit(spark, extracts).count() == 16


def test_scope_codes_are_exactly_two_letters():
    with pytest.raises(ScopeError):
        parse_scope("FL\n")
