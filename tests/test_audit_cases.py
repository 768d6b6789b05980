"""Small audit and dimension results, computed by hand."""

from builders import raw_rows, write_root
from peerscope.operators import quality, star
from peerscope.operators.standardize import standardize
from peerscope.plans import analysis, warehouse
from peerscope.sources.extracts import resolve_headers


def lines(spark, rows):
    return standardize(resolve_headers(raw_rows(spark, rows), "t"), ("FL", "GA"))


def test_a_zip_code_gets_its_smallest_state(spark):
    found = star.dim_geography(lines(spark, [
        dict(zip="33101", state="GA"), dict(zip="33101", state="fl "), dict(zip="33101", state="GA"),
        dict(zip="30301", state="GA"), dict(zip="10001", state="NY")]))
    assert sorted(map(tuple, found.collect())) == [("30301", "GA"), ("33101", "FL")]


def test_specialties_by_number_of_providers(spark):
    providers = spark.createDataFrame(
        [("1", "Urology"), ("2", "Urology"), ("3", "Dermatology"), ("4", "Cardiology"), ("5", "cardiology"), ("6", None)],
        "rndrg_npi string, rndrg_prvdr_type string")
    counts = {r.rndrg_prvdr_type: r.cnt for r in quality.specialty_provider_counts(providers).collect()}
    assert counts == {"Urology": 2, "Dermatology": 1, "Cardiology": 1, "cardiology": 1}
    top = sorted(map(tuple, quality.top_specialties(providers, n=3).collect()))
    assert top == [(1, "Urology", 2), (2, "Cardiology", 1), (3, "Dermatology", 1)]
    assert quality.top_specialties(providers.limit(0)).count() == 0


def test_the_sample_is_the_first_fact_in_key_order(spark):
    facts = star.fact_services(lines(spark, [
        dict(npi="1000000002", code="A0001"), dict(npi="1000000001", code="G0002"),
        dict(npi="1000000001", code="G0001", sub="1,200.25", alw="50.5", pay="", benes="12")]))
    found = {r.column_name: r.value for r in quality.sample_fact(facts).orderBy("ordinal").collect()}
    assert list(found) == list(star.FACT_COLUMNS)
    assert (found["rndrg_npi"], found["hcpcs_cd"], found["tot_benes"]) == ("1000000001", "G0001", "12")
    assert (found["avg_srvc_smtd_chrg"], found["avg_medcr_alwd_amt"], found["avg_medcr_pymt_amt"]) == ("1200.25", "50.5", None)


def test_a_warehouse_without_benchmarks_gets_a_warning(spark):
    stored = spark.range(3)
    assert tuple(quality.benchmark_presence(stored).first()) == (3, False)
    assert tuple(quality.benchmark_presence(stored.limit(0)).first()) == (0, True)


def test_load_counts(spark, scratch):
    root = write_root(spark, f"{scratch}/extracts", raw_rows(spark, [
        dict(), dict(code="G0002"), dict(npi="1000000002", state="GA", zip="30301"),
        dict(npi="1000000003", state="TX"), dict(npi=None)]))
    assert warehouse.load_stats(spark, root, "FL, GA").first().asDict() == {
        "rows_read": 5, "rows_extracted": 3, "providers": 2, "procedures": 2, "geographies": 2, "facts": 3,
        "benchmark_groups": 2}


def test_states_scored_alone_have_their_own_peers(spark, scratch):
    # Ten lines a state: in Florida one is charged at three times the others' markup, in Georgia none.
    rows = [dict(npi=f"10000000{i:02d}", sub="300" if i == 0 else "100") for i in range(10)]
    rows += [dict(npi=f"10000001{i:02d}", sub="300", state="GA", zip="30301") for i in range(10)]
    root = write_root(spark, f"{scratch}/extracts", raw_rows(spark, rows))
    found = analysis.per_state_markup_anomalies(spark, root).collect()
    assert [r.rndrg_npi for r in found] == ["1000000000"]
