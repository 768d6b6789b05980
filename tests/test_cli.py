"""The command line lists the jobs and runs one into a Parquet folder."""

import contextlib
import io

from peerscope.__main__ import available_jobs, main


def test_lists_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    names = [line.split(":", 1)[0] for line in out.getvalue().splitlines()]
    assert names == sorted(available_jobs())
    assert {"markup_anomalies", "em_upcoding", "peer_variance", "diagnostics_run"} <= set(names)


def test_runs_a_job_into_parquet(spark, sf001, scratch):
    assert main(["em_upcoding", sf001, f"{scratch}/out", "--scope", "FL, GA"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns[0] == "rndrg_npi"
    assert written.count() == available_jobs()["em_upcoding"](spark, sf001).count()
