"""The provider dimension's pick against a brute-force smallest tuple on generated names."""

from hypothesis import given, settings
from hypothesis import strategies as st

from peerscope.operators import star

# Made-up name fragments with case, accents and characters beyond Latin-1.
TEXT = st.one_of(st.none(), st.sampled_from(["Zed", "abe", "Abe", "Émile", "émile", "O’Neil",
                                              "ab", "a", "Zed ", "名"]))
ROW = st.tuples(st.sampled_from(["1000000001", "1000000002", "1000000003"]),
                TEXT, TEXT, st.sampled_from([None, "MD", "DO"]), TEXT)


def brute_force(rows):
    best = {}
    for npi, *attrs in rows:
        key = tuple((v is None, v or "") for v in attrs)
        if npi not in best or key < best[npi][0]:
            best[npi] = (key, tuple(attrs))
    return {npi: attrs for npi, (_, attrs) in best.items()}


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30))
def test_smallest_tuple_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "rndrg_npi string, rndrg_prvdr_last_org_name string, "
                                     "rndrg_prvdr_first_name string, rndrg_prvdr_crdntl string, "
                                     "rndrg_prvdr_type string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in star.dim_providers(df).collect()}
    assert got == brute_force(rows)
