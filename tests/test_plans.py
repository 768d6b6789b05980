"""Physical plans: no cartesian products and no row-at-a-time Python in any job."""

import contextlib
import inspect
import io

import pytest

from peerscope.plans import analysis, audit, jobs, reporting, warehouse

# Jobs that write (or stage) before returning are checked through their returned frames too.
JOBS = [(m, n) for m in (jobs, audit, reporting, warehouse, analysis)
        for n, f in inspect.getmembers(m, inspect.isfunction)
        if f.__module__ == m.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
        and inspect.signature(f).return_annotation == "DataFrame"
        and all(p.default is not p.empty for p in list(inspect.signature(f).parameters.values())[2:])]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_cartesian_or_python_rows(spark, data_root, module, name):
    df = getattr(module, name)(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    for word in FORBIDDEN:
        assert word not in text, (name, word)


def test_every_job_is_checked():
    assert len(JOBS) >= 60
