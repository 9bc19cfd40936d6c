"""Physical plans: built-in jobs stay in the JVM and scans read only what they need."""

import contextlib
import io
import inspect

import pytest

from jobloom.plans import derivations, history, matching, reports, versions

PYTHON_BY_DESIGN = {"person_name_normalize", "postcode_udf_normalize"}


def _jobs():
    for module in (reports, derivations, versions, matching, history):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                yield name, fn


JOBS = sorted(_jobs(), key=lambda item: item[0])


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_no_rdd_and_no_python_in_built_in_jobs(spark, sf0001, name, fn):
    plan = _plan(fn(spark, sf0001))
    assert "ExistingRDD" not in plan
    if name not in PYTHON_BY_DESIGN:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_prune_columns(spark, sf0001):
    plan = _plan(reports.city_price_stats(spark, sf0001))
    assert "ReadSchema: struct<city:string,asking_price:string>" in plan
    plan = _plan(reports.late_arrival_report(spark, sf0001))
    assert "ReadSchema: struct<change_id:bigint,changed_at:timestamp_ntz,loaded_at:timestamp_ntz>" in plan
