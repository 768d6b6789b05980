"""Hand-computed cases on both sides of every rule threshold."""

from builders import raw_rows
from peerscope.operators import benchmarks as bm
from peerscope.operators import rules, star
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import resolve_headers

SCOPE = ("FL", "GA")


def lines_of(spark, rows):
    return standardize(resolve_headers(raw_rows(spark, rows), "provider_service_raw"), SCOPE)


def markup_of(spark, rows):
    lines = lines_of(spark, rows)
    providers = star.dim_providers(lines)
    return rules.markup_flags(lines, providers, bm.benchmarks_by_provider(lines, providers))


def group(n, **values):
    return [dict(npi=f"10000{i:05d}", **values) for i in range(n)]


def test_markup_flags_the_outlier_of_ten(spark):
    rows = group(9, sub="200.50", alw="100.25") + [dict(npi="1999999999", sub="401.00",
                                                        alw="100.25")]
    out = markup_of(spark, rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.rndrg_npi, r.provider_markup_ratio, r.peer_group_markup_baseline,
            r.peer_group_row_count, r.elasticity_risk_points) == ("1999999999", 4.0, 2.2, 10, 35)


def test_markup_needs_ten_peers(spark):
    rows = group(8, sub="200.50", alw="100.25") + [dict(npi="1999999999", sub="401.00",
                                                        alw="100.25")]
    assert markup_of(spark, rows).count() == 0


def test_markup_threshold_is_strict(spark):
    rows = group(5, sub="200", alw="100") + [dict(npi=f"20000{i:05d}", sub="300", alw="100")
                                             for i in range(5)]
    assert markup_of(spark, rows).count() == 0


def test_benchmark_markup_is_mean_of_ratios(spark):
    lines = lines_of(spark, [dict(npi="1", sub="100", alw="50"), dict(npi="2", sub="100",
                                                                      alw="25")])
    assert bm.benchmarks_by_line(lines).first().peer_avg_markup_ratio == 3.0


def test_benchmark_uses_true_division_in_both_builders(spark):
    lines = lines_of(spark, [dict(sub="250.00", alw="100.00")])
    providers = star.dim_providers(lines)
    assert bm.benchmarks_by_line(lines).first().peer_avg_markup_ratio == 2.5
    assert bm.benchmarks_by_provider(lines, providers).first().peer_avg_markup_ratio == 2.5


def test_benchmark_counts_only_eligible_lines(spark):
    lines = lines_of(spark, [dict(npi="1"), dict(npi="2", alw="0"), dict(npi="3", sub=None)])
    assert bm.benchmarks_by_line(lines).first().peer_row_count == 1


def test_benchmark_payment_mean_skips_nulls_but_counts_lines(spark):
    lines = lines_of(spark, [dict(npi="1", pay="40"), dict(npi="2", pay=None)])
    r = bm.benchmarks_by_line(lines).first()
    assert (r.peer_avg_payment_amt, r.peer_row_count) == (40.0, 2)


def upcoding_of(spark, rows):
    lines = lines_of(spark, rows)
    return rules.em_upcoding(rules.em_mix(lines), star.dim_providers(lines)).collect()


def test_upcoding_flags_majority_level_five(spark):
    out = upcoding_of(spark, [dict(code="99215", srv="26"), dict(code="99213", srv="24")])
    assert [(r.level_5_utilization_share, r.upcoding_risk_points) for r in out] == [(52.0, 30)]


def test_upcoding_pools_places_and_ignores_other_codes(spark):
    out = upcoding_of(spark, [dict(code="99215", srv="13", pos="O"),
                              dict(code="99215", srv="13", pos="F"),
                              dict(code="99213", srv="24"), dict(code="99205", srv="500")])
    assert [(r.volume_level_5, r.total_em_volume, r.level_5_utilization_share)
            for r in out] == [(26.0, 50.0, 52.0)]


def test_upcoding_exactly_half_is_not_flagged(spark):
    assert upcoding_of(spark, [dict(code="99215", srv="25"), dict(code="99213", srv="25")]) == []


def test_upcoding_needs_fifty_services(spark):
    assert upcoding_of(spark, [dict(code="99215", srv="49")]) == []


def test_upcoding_can_flag_a_null_specialty(spark):
    out = upcoding_of(spark, [dict(code="99215", srv="60", spec=None)])
    assert len(out) == 1 and out[0].rndrg_prvdr_type is None


def variance_of(spark, rows):
    lines = lines_of(spark, rows)
    providers = star.dim_providers(lines)
    return rules.peer_variance(lines, providers, star.dim_procedures(lines),
                               bm.peer_stats(lines, providers)).collect()


def allowed_group(values):
    return [dict(npi=f"30000{i:05d}", alw=v) for i, v in enumerate(values)]


def test_variance_scores_forty_and_twenty(spark):
    out = variance_of(spark, allowed_group(["140", "125", "75", "60"] + ["100"] * 16))
    assert len(out) == 20
    by_amount = {r.avg_medcr_alwd_amt: r for r in out}
    assert by_amount[140.0].benchmark_variance_risk_points == 40
    assert by_amount[125.0].benchmark_variance_risk_points == 20
    assert by_amount[60.0].allowed_amt_pct_vs_peer == -40.0
    assert sum(r.benchmark_variance_risk_points for r in out) == 60


def test_variance_needs_twenty_peers(spark):
    out = variance_of(spark, allowed_group(["140", "125", "75", "60"] + ["100"] * 15))
    assert len(out) == 19 and all(r.benchmark_variance_risk_points == 0 for r in out)


def test_variance_keeps_a_line_with_null_allowed(spark):
    rows = allowed_group(["140", "125", "75", "60"] + ["100"] * 16)
    rows.append(dict(npi="3999999999", alw=None))
    out = variance_of(spark, rows)
    assert len(out) == 21 and {r.peer_group_row_count for r in out} == {20}
    null_line = [r for r in out if r.avg_medcr_alwd_amt is None][0]
    assert null_line.allowed_amt_delta_vs_peer is None
    assert null_line.benchmark_variance_risk_points == 0


def test_variance_percent_is_null_for_zero_mean(spark):
    out = variance_of(spark, allowed_group(["0"] * 20))
    assert all(r.allowed_amt_pct_vs_peer is None and r.benchmark_variance_risk_points == 0
               for r in out)


def test_dimension_specialty_drives_provider_benchmarks(spark):
    rows = [dict(npi="1", spec="Cardiology"), dict(npi="1", spec="Anesthesiology")]
    lines = lines_of(spark, rows)
    providers = star.dim_providers(lines)
    assert providers.count() == 1
    assert providers.first().rndrg_prvdr_type == "Anesthesiology"
    assert bm.benchmarks_by_line(lines).count() == 2
    assert bm.benchmarks_by_provider(lines, providers).count() == 1
