import json
import os

import pytest
from pyspark.sql import functions as F

from jobloom.plans.jobs import JobError, build_job, job_result, open_job, run_chain, run_job, run_job_file
from jobloom.sources import paths


@pytest.fixture()
def workshop(spark, workdir):
    """Made-up machines, and repairs kept in a folder per workshop; some repairs name no known machine."""
    machines = [(3, "press", 120.5), (5, "lathe", 40.0), (8, "press", None), (9, "saw", 7.25)]
    repairs = [("3", 20, "north"), ("3", 35, "south"), ("8", 10, "south"), ("77", 5, "north"), ("n/a", 1, "north")]
    spark.createDataFrame(machines, "serial long, model string, hours double").write.json(f"{workdir}/machines")
    spark.createDataFrame(repairs, "machine string, cost int, workshop string").write.partitionBy("workshop").csv(f"{workdir}/repairs", sep="|")
    return workdir


ON = "m.serial = try_cast(r.machine AS BIGINT)"


def machines_input(root):
    return {"alias": "m", "format": "json", "path": f"{root}/machines"}


def repair_job(root, *steps, output=None):
    """A job over machines and repairs that pairs them, unless other steps are given."""
    repairs = {"alias": "r", "format": "csv", "path": f"{root}/repairs/*/", "schema": "machine STRING, cost INT, workshop STRING",
               "options": {"basePath": f"{root}/repairs", "sep": "|"}}
    pair = [{"join": "inner", "other": "r", "on": ON}, {"drop": "r.machine"}]
    job = {"input": [machines_input(root), repairs], "transformations": list(steps) or pair}
    return job | ({"output": {"path": output, "format": "json", "mode": "overwrite"}} if output else {})


def test_join_and_drop(spark, workshop):
    out = build_job(spark, repair_job(workshop))
    assert out.columns == ["hours", "model", "serial", "cost", "workshop"]
    assert sorted((r.serial, r.cost, r.workshop) for r in out.collect()) == [(3, 20, "north"), (3, 35, "south"), (8, 10, "south")]


def test_steps_see_what_earlier_ones_made(spark, workshop):
    steps = [
        {"filter": "serial <> 9"},
        {"col": "use", "value": "named_struct('kind', upper(model), 'long', hours > 100)"},
        {"flatten": True},
        {"rename": {"use.kind": "kind"}},
        {"dedupe": "kind", "order_by": [{"col": "serial", "ascending": True}]},
        {"group_by": ["kind"], "aggregate": {"first_serial": "min(serial)", "machines": "count(*)"}},
    ]
    got = build_job(spark, {"input": machines_input(workshop), "transformations": steps})
    assert {tuple(r) for r in got.collect()} == {("PRESS", 3, 1), ("LATHE", 5, 1)}


def test_global_aggregate(spark, workshop):
    total = {"group_by": [], "aggregate": {"hours": "sum(hours)"}}
    assert build_job(spark, {"input": machines_input(workshop), "transformations": [total]}).collect() == [(167.75,)]


@pytest.mark.parametrize("how, rows", [("left", 5), ("right", 5), ("full", 7), ("left_semi", 2), ("left_anti", 2), ("cross", 20)])
def test_join_types(spark, workshop, how, rows):
    step = {"join": how, "other": "r"} | ({} if how == "cross" else {"on": ON})
    assert build_job(spark, repair_job(workshop, step)).count() == rows


def test_semi_and_anti_split_the_left_side(spark, workshop):
    kept, left_out = (build_job(spark, repair_job(workshop, {"join": how, "other": "r", "on": ON})) for how in ("left_semi", "left_anti"))
    assert [sorted(r.serial for r in df.collect()) for df in (kept, left_out)] == [[3, 8], [5, 9]]


def test_range_join(spark, workshop):
    step = {"join": "inner", "other": "r", "on": "r.cost BETWEEN m.hours - 10 AND m.hours + 10"}
    assert sorted((r.serial, r.cost) for r in build_job(spark, repair_job(workshop, step)).collect()) == [(5, 35), (9, 1), (9, 5), (9, 10)]


@pytest.mark.parametrize("step", [{"bogus": 1}, {"col": "a", "value": "1", "drop": "b"}, {"join": "inner", "other": "unknown", "on": "1=1"}])
def test_malformed_steps_raise(spark, workshop, step):
    with pytest.raises(JobError):
        build_job(spark, repair_job(workshop, step))


def test_open_job_writes_only_on_normal_exit(spark, workshop):
    out = f"{workshop}/out1"
    with pytest.raises(RuntimeError):
        with open_job(spark, repair_job(workshop, output=out)):
            raise RuntimeError("stop")
    assert not os.path.exists(out)
    with open_job(spark, repair_job(workshop, output=out)) as df:
        df = df.limit(0)
    assert spark.read.json(out).count() == 3


def test_user_functions_run_after_steps_and_result_is_not_written(spark, workshop):
    out = f"{workshop}/never"
    df = job_result(spark, repair_job(workshop, output=out), lambda d: d.filter(F.col("workshop") == "north"))
    assert df.count() == 1 and not os.path.exists(out)


def test_run_job_writes(spark, workshop):
    run_job(spark, repair_job(workshop, output=f"{workshop}/out2"))
    assert spark.read.json(f"{workshop}/out2").count() == 3


def test_chain_runs_in_order_and_resumes(spark, workshop):
    a, b, c = f"{workshop}/a", f"{workshop}/b", f"{workshop}/c"
    jobs = [
        {"input": machines_input(workshop), "transformations": [],
         "output": {"path": a, "mode": "overwrite"}},
        {"input": [a], "transformations": [{"col": "x", "value": "serial * 2"}], "output": {"path": b, "mode": "overwrite"}},
        {"input": [b], "transformations": [{"group_by": [], "aggregate": {"s": "sum(x)"}}],
         "output": {"path": c, "mode": "overwrite"}},
    ]
    assert run_chain(spark, jobs) == [a, b, c]
    assert spark.read.parquet(c).first().s == 50
    stamp = os.path.getmtime(f"{a}/_SUCCESS")
    run_chain(spark, jobs, resume=True)
    assert os.path.getmtime(f"{a}/_SUCCESS") == stamp


def test_chain_stops_at_first_failure_keeping_earlier_outputs(spark, workshop):
    a = f"{workshop}/ka"
    jobs = [
        {"input": machines_input(workshop), "transformations": [],
         "output": {"path": a, "mode": "overwrite"}},
        {"input": [a], "transformations": [{"drop": "model"}], "output": {"path": f"{workshop}/kb", "partitionBy": "model"}},
        {"input": [a], "transformations": [], "output": {"path": f"{workshop}/kc"}},
    ]
    with pytest.raises(Exception):
        run_chain(spark, jobs)
    assert spark.read.parquet(a).count() == 4 and not os.path.exists(f"{workshop}/kc")


def test_window_expression_in_a_derive_step(spark, workshop):
    job = {
        "input": machines_input(workshop),
        "transformations": [
            {"col": "newest", "value": "row_number() OVER (PARTITION BY model ORDER BY serial DESC)"},
            {"col": "running", "value": "sum(hours) OVER (ORDER BY serial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"},
        ],
    }
    got = sorted((r.serial, r.newest, r.running) for r in build_job(spark, job).collect())
    assert got == [(3, 2, 120.5), (5, 1, 160.5), (8, 1, 160.5), (9, 1, 167.75)]


def test_bundled_document_with_placeholders(spark, sf0001, workdir):
    from jobloom.plans.described import load_document, run_document

    doc = load_document("listing_with_city_report.json", data_dir=sf0001, output=f"{workdir}/report")
    assert doc["output"]["path"] == f"{workdir}/report"
    out = run_document(spark, doc)
    assert set(out.columns) == {"province", "change_year", "status_clean", "changes", "houses", "last_change"}
    assert out.count() > 0 and os.path.exists(f"{workdir}/report/_SUCCESS")


def test_document_with_output_contract(spark, workshop):


    # JSON inference orders columns by name, so the result is (name, id2).
    contract = {"type": "struct", "fields": [
        {"name": "name", "type": "string", "nullable": True, "metadata": {}},
        {"name": "number", "type": "long", "nullable": False, "metadata": {}},
    ]}
    text = json.dumps({
        "input": machines_input(workshop),
        "transformations": [{"drop": "hours"}],
        "output": {"path": f"{workshop}/contracted", "schema": contract},
    })
    from jobloom.plans.described import load_document

    run_job(spark, load_document(text))
    back = spark.read.parquet(f"{workshop}/contracted")
    assert back.columns == ["name", "number"]
    assert sorted(r.number for r in back.collect()) == [3, 5, 8, 9]


def test_resume_rewrites_an_unfinished_output_of_an_error_mode_job(spark, workshop):
    a = f"{workshop}/ua"
    job = {"input": machines_input(workshop), "transformations": [],
           "output": {"path": a}}
    # What a stopped write leaves behind: task files that were never committed.
    spark.range(3).write.parquet(f"{a}/_temporary/0/task")
    run_chain(spark, [job], resume=True)
    assert spark.read.parquet(a).count() == 4 and os.path.exists(f"{a}/_SUCCESS")


def test_resumed_chain_renews_what_reads_a_renewed_output(spark, workdir):
    source, b, d = (f"{workdir}/{name}" for name in ("source", "b", "d"))
    spark.range(10).write.parquet(source)
    spark.range(3).write.parquet(d)
    spark.range(3).write.parquet(b)
    os.remove(f"{b}/_SUCCESS")
    jobs = [
        {"input": [source], "transformations": [], "output": {"path": b}},
        {"input": [b], "transformations": [], "output": {"path": d}},
    ]
    run_chain(spark, jobs, resume=True)
    assert spark.read.parquet(d).count() == 10
    written = os.path.getmtime(f"{d}/_SUCCESS")
    run_chain(spark, jobs, resume=True)
    assert os.path.getmtime(f"{d}/_SUCCESS") == written


def test_resumed_chain_renews_what_reads_a_folder_above(spark, workdir):
    source, b, d = (f"{workdir}/{name}" for name in ("source", "all/part=1", "d"))
    spark.range(10).write.parquet(source)
    spark.range(3).write.parquet(d)
    jobs = [
        {"input": [source], "transformations": [], "output": {"path": b}},
        {"input": {"alias": "all", "format": "parquet", "path": f"file:{workdir}/all"}, "transformations": [], "output": {"path": d}},
    ]
    run_chain(spark, jobs, resume=True)
    assert spark.read.parquet(d).count() == 10


def test_job_file_is_checked_before_anything_is_written(spark, workshop):
    good = {"input": machines_input(workshop), "transformations": [{"filter": "serial < 8"}],
            "output": {"path": f"{workshop}/out"}}
    for name, text in {
        "cut off": json.dumps(good)[:-5],
        "not a job": "machines",
        "no output": json.dumps({**good, "output": {}}),
        "no steps": json.dumps({k: v for k, v in good.items() if k != "transformations"}),
        "second one is wrong": json.dumps([good, {**good, "transformations": [{"unknown": 1}]}]),
    }.items():
        paths.write_text(spark, f"{workshop}/{name}.json", text)
        with pytest.raises(JobError):
            run_job_file(spark, f"{workshop}/{name}.json")
    with pytest.raises(Exception, match="missing.json"):
        run_job_file(spark, f"{workshop}/missing.json")
    assert not os.path.exists(f"{workshop}/out")
    paths.write_text(spark, f"{workshop}/job.json", json.dumps(good).replace(workshop, "${root}"))
    assert run_job_file(spark, f"{workshop}/job.json", root=workshop) == [f"{workshop}/out"]
    assert sorted(r.serial for r in spark.read.parquet(f"{workshop}/out").collect()) == [3, 5]
