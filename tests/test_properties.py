"""Results do not depend on input order or partitioning."""

from collections import Counter

from peerscope.operators import benchmarks as bm
from peerscope.operators import rules, star
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import read_resolved_extracts
from pyspark.sql import functions as F


def tables(resolved):
    lines = standardize(resolved, ("FL", "GA"))
    providers = star.dim_providers(lines)
    bench = bm.benchmarks_by_provider(lines, providers)
    return {
        "providers": providers,
        "procedures": star.dim_procedures(lines),
        "benchmarks": bench,
        "peer_stats": bm.peer_stats(lines, providers),
        "markup": rules.markup_flags(lines, providers, bench),
    }


def test_shuffled_input_gives_identical_tables(spark, sf001):
    resolved = read_resolved_extracts(spark, sf001)
    shuffled = resolved.repartition(17, F.rand(seed=11)).orderBy(F.rand(seed=5))
    a, b = tables(resolved), tables(shuffled)
    for name in a:
        assert Counter(map(tuple, a[name].collect())) == Counter(map(tuple, b[name].collect())), name


def test_provider_benchmarks_equal_line_benchmarks_for_single_specialty_providers(spark, sf001):
    lines = standardize(read_resolved_extracts(spark, sf001), ("FL", "GA"))
    single = (lines.groupBy("rndrg_npi").agg(F.count_distinct(
        F.coalesce("rndrg_prvdr_type", F.lit("\u0000"))).alias("k")).where("k = 1"))
    lines = lines.join(single.select("rndrg_npi"), "rndrg_npi")
    providers = star.dim_providers(lines)
    a = bm.benchmarks_by_line(lines).collect()
    b = bm.benchmarks_by_provider(lines, providers).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
