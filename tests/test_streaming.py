"""Streaming ingest resumes after a stop without losing or repeating a file."""

import os
import time
from collections import Counter

from builders import raw_rows
from peerscope.config import RuleConfig
from peerscope.operators import benchmarks as bm
from peerscope.operators import rules, star
from peerscope.operators.standardize import standardize
from peerscope.sources.extracts import resolve_headers
from peerscope.streaming import landing as st
from test_plans import plan_text


def deliver(spark, rows, folder, index):
    """Write one delivered file into the landing folder with an increasing mtime."""
    scratch = f"{os.path.dirname(folder)}/tmp{index}"
    raw_rows(spark, rows).coalesce(1).write.parquet(scratch)
    part = [f for f in os.listdir(scratch) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{index:03d}.parquet")
    os.replace(os.path.join(scratch, part), target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


def files(n):
    out = []
    for i in range(n):
        out.append([dict(npi=f"10000000{i:02d}", code="99215", srv="30", file=f"f{i}"),
                    dict(npi=f"10000000{i:02d}", code="99213", srv="20", file=f"f{i}"),
                    dict(npi="1000000077", code="99215", srv="10", file=f"f{i}"),
                    dict(npi="1000000077", state="NC", file=f"f{i}")])
    return out


def test_ingest_and_state_survive_a_restart(spark, scratch):
    landing = f"{scratch}/landing/provider_service_raw"
    deliveries = files(4)
    schema = raw_rows(spark, deliveries[0]).schema
    layouts = [st.LandingLayout("provider_service_raw", landing, schema)]
    for i in range(2):
        deliver(spark, deliveries[i], landing, i)

    def run():
        lines = st.line_stream(spark, layouts, ("FL", "GA"))
        st.start_line_ingest(lines, f"{scratch}/lines", f"{scratch}/ck-lines").awaitTermination()
        lines = st.line_stream(spark, layouts, ("FL", "GA"))
        st.start_em_state(lines, f"{scratch}/state", f"{scratch}/ck-state").awaitTermination()

    run()
    assert spark.read.parquet(f"{scratch}/lines").count() == 6
    for i in range(2, 4):
        deliver(spark, deliveries[i], landing, i)
    run()
    run()

    every = raw_rows(spark, [r for d in deliveries for r in d])
    batch = standardize(resolve_headers(every, "provider_service_raw"), ("FL", "GA"))
    streamed = spark.read.parquet(f"{scratch}/lines")
    assert Counter(map(tuple, streamed.select(*batch.columns).collect())) == \
        Counter(map(tuple, batch.collect()))

    want = rules.em_upcoding(rules.em_mix(batch), star.dim_providers(batch), RuleConfig())
    got = st.current_upcoding(spark, f"{scratch}/state")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert got.count() == 4


def test_markup_flags_stream_emits_each_flag_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing/provider_service_raw"
    peers = [dict(npi=f"10000000{i:02d}", sub="200.50", alw="100.25", file="f0")
             for i in range(9)]
    deliveries = [peers, [dict(npi="1000000099", sub="401.00", alw="100.25", file="f1")],
                  [dict(npi="1000000099", sub="401.00", alw="100.25", file="f2"),
                   dict(npi="1000000098", sub="150.00", alw="100.25", file="f2")]]
    every = raw_rows(spark, [r for d in deliveries for r in d])
    batch = standardize(resolve_headers(every, "provider_service_raw"), ("FL", "GA"))
    providers = star.dim_providers(batch)
    stored = bm.benchmarks_by_provider(batch, providers)
    layouts = [st.LandingLayout("provider_service_raw", landing, every.schema)]

    def run():
        lines = st.line_stream(spark, layouts, ("FL", "GA"))
        st.start_markup_flags(lines, providers, stored, f"{scratch}/flags",
                              f"{scratch}/ck-flags").awaitTermination()

    deliver(spark, deliveries[0], landing, 0)
    deliver(spark, deliveries[1], landing, 1)
    run()
    deliver(spark, deliveries[2], landing, 2)
    run()
    run()
    flags = spark.read.parquet(f"{scratch}/flags").collect()
    assert sorted((r.rndrg_npi, r.src_file, r.provider_markup_ratio) for r in flags) == \
        [("1000000099", "f1", 4.0), ("1000000099", "f2", 4.0)]


def batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_visit_state_takes_a_backlog_of_small_files_in_one_batch(spark, scratch):
    landing = f"{scratch}/landing/provider_service_raw"
    for i, rows in enumerate(files(3)):
        deliver(spark, rows, landing, i)
    layouts = [st.LandingLayout("provider_service_raw", landing, raw_rows(spark, files(1)[0]).schema)]

    def flagged(name, **limit):
        lines = st.line_stream(spark, layouts, ("FL", "GA"), **limit)
        st.start_em_state(lines, f"{scratch}/{name}", f"{scratch}/ck-{name}").awaitTermination()
        return batches(f"{scratch}/ck-{name}"), sorted(map(tuple, st.current_upcoding(spark, f"{scratch}/{name}").collect()))

    whole, found = flagged("whole")
    assert whole == 1 and len(found) == 3
    # A limit below the size of any file leaves a batch for each.
    assert flagged("single", bytes_per_batch=1) == (3, found)


def test_markup_flags_join_the_stored_tables_once_for_a_backlog(spark, scratch):
    landing = f"{scratch}/landing/provider_service_raw"
    peers = [dict(npi=f"10000000{i:02d}", sub="200.50", alw="100.25", file="f0") for i in range(10)]
    deliveries = [peers, *[[dict(npi="1000000001", sub="401.00", alw="100.25", file=f"f{i}")] for i in (1, 2, 3)]]
    for i, rows in enumerate(deliveries):
        deliver(spark, rows, landing, i)
    stored = standardize(resolve_headers(raw_rows(spark, peers), "provider_service_raw"), ("FL", "GA"))
    providers = star.dim_providers(stored)
    layouts = [st.LandingLayout("provider_service_raw", landing, raw_rows(spark, peers).schema)]
    st.start_markup_flags(st.line_stream(spark, layouts, ("FL", "GA")), providers,
                          bm.benchmarks_by_provider(stored, providers), f"{scratch}/flags",
                          f"{scratch}/checkpoint").awaitTermination()
    assert sorted(r.src_file for r in spark.read.parquet(f"{scratch}/flags").collect()) == ["f1", "f2", "f3"]
    assert batches(f"{scratch}/checkpoint") == 1


def test_stored_providers_are_not_sent_through_the_driver(spark, scratch):
    stored = standardize(resolve_headers(raw_rows(spark, files(1)[0]), "provider_service_raw"), ("FL", "GA"), keep=("src_file",))
    providers = star.dim_providers(stored)
    providers.write.parquet(f"{scratch}/providers")
    bm.benchmarks_by_provider(stored, providers).write.parquet(f"{scratch}/benchmarks")
    plan = plan_text(st.markup_stream(stored, spark.read.parquet(f"{scratch}/providers"), spark.read.parquet(f"{scratch}/benchmarks")))
    joins = [line for line in plan.split("\n\n")[0].splitlines() if "Join" in line]
    assert ["SortMergeJoin" in line for line in joins] == [False, True]  # benchmarks are few
