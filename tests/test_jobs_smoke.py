"""Every ready-made job runs on the smallest tables with a stable schema."""

import inspect

import pytest

from textsieve.plans import jobs

JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    rows = df.collect()
    assert [f.name for f in df.schema.fields] == list(df.columns)
    assert all(len(r) == len(df.columns) for r in rows)
