"""Described jobs: read named inputs, apply steps in order, write one output.

A job is a dict (usually loaded from JSON)::

    {
      "input": [{"alias": "o", "format": "parquet", "path": ".../orders"},
                {"alias": "c", "format": "parquet", "path": ".../customer"}],
      "transformations": [
        {"dedupe": ["o_custkey"], "order_by": ["o_orderdate", "o_orderkey"]},
        {"join": "inner", "other": "c", "on": "o.o_custkey = c.c_custkey"},
        {"drop": "c.c_custkey"},
        {"col": "cents", "value": "cast(round(o_totalprice * 100) as bigint)"},
        {"group_by": ["c_mktsegment"], "aggregate": {"customers": "count(*)"}}
      ],
      "output": {"path": "...", "format": "parquet", "mode": "overwrite"}
    }

The first input drives; the others are used by join steps.  Step kinds:

=============  ==============================================================
``col``        derive: ``{"col": name, "value": "<Spark SQL expression>"}``
``drop``       ``{"drop": "alias.column"}``
``join``       ``{"join": "inner"|"left"|...|"cross", "other": alias, "on": "<predicate>" | [names]}``
``dedupe``     ``{"dedupe": key | [keys], "order_by": [cols], "ascending": false,
               "keep_ties": false, "audit": false}``; an ordering column may be
               ``{"col": name, "ascending": true, "nulls": "last"}``
``rename``     ``{"rename": {"old": "new", ...}}``
``flatten``    ``{"flatten": true}``
``filter``     ``{"filter": "<predicate>"}`` keeps the rows for which it is true
``group_by``   ``{"group_by": [keys], "aggregate": {"name": "<aggregate SQL>"}}``
=============  ==============================================================

Steps become DataFrame calls, so the whole job is one lazy plan that Catalyst
optimises end to end (pruning columns the output never uses, pushing filters
into scans); nothing runs until the output is written or the caller asks.
"""

from __future__ import annotations

import copy
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.aggregate import group_aggregate
from jobloom.operators.columns import derive_column, drop_column, flatten_structs, rename_columns
from jobloom.operators.dedupe import dedupe
from jobloom.operators.joins import join_step
from jobloom.sources import paths
from jobloom.sources.readers import read_inputs
from jobloom.sources.writers import DEFAULT_OUTPUT_FORMAT, write_output

TableFunction = Callable[[DataFrame], DataFrame]
STEP_KINDS = ("col", "join", "drop", "dedupe", "rename", "flatten", "filter", "group_by")


class JobError(ValueError):
    """A job document is malformed."""


def _step_kind(step: Mapping) -> str:
    if not isinstance(step, Mapping):
        raise JobError(f"a step is an object, not {type(step).__name__}")
    kinds = [k for k in STEP_KINDS if k in step]
    if len(kinds) != 1:
        raise JobError(f"a step needs exactly one of {STEP_KINDS}, got {sorted(step)}")
    return kinds[0]


def apply_step(df: DataFrame, step: Mapping, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply one described step to the running result."""
    kind = _step_kind(step)
    if kind == "col":
        return derive_column(df, step["col"], step["value"])
    if kind == "drop":
        return drop_column(df, step["drop"])
    if kind == "join":
        other = step.get("other")
        if other not in inputs:
            raise JobError(f"join names unknown input {other!r}")
        return join_step(df, inputs[other], step["join"], step.get("on"))
    if kind == "dedupe":
        return dedupe(
            df,
            key=step["dedupe"],
            order_by=step.get("order_by"),
            ascending=bool(step.get("ascending", False)),
            keep_ties=bool(step.get("keep_ties", False)),
            audit=bool(step.get("audit", False)),
        )
    if kind == "rename":
        return rename_columns(df, step["rename"])
    if kind == "flatten":
        return flatten_structs(df)
    if kind == "filter":
        return df.filter(step["filter"])
    return group_aggregate(df, step["group_by"], step.get("aggregate") or {})


def document_text(text_or_path: str, **params: str) -> str:
    """A job document (JSON text, a file path, or the name of a bundled document) with
    its ``${name}`` placeholders filled from ``params``."""
    text = text_or_path
    if not text_or_path.lstrip().startswith(("{", "[")):
        bundled = resources.files("jobloom.plans.documents").joinpath(text_or_path)
        if bundled.is_file():
            text = bundled.read_text(encoding="utf-8")
        else:
            with open(text_or_path, encoding="utf-8") as handle:
                text = handle.read()
    filled = Template(text).safe_substitute(params)
    missing = sorted(set(re.findall(r"\$\{(\w+)\}", filled)))
    if missing:
        raise KeyError(f"job document needs values for {missing}")
    return filled


def load_document(text_or_path: str, **params: str):
    """The job, or list of jobs, of a document given as for :func:`document_text`."""
    return json.loads(document_text(text_or_path, **params))


def _check_job(job: Mapping, keys: Sequence[str] = ("input", "transformations")) -> None:
    if not isinstance(job, Mapping):
        raise JobError(f"a job is an object, not {type(job).__name__}")
    for key in keys:
        if key not in job:
            raise JobError(f"job is missing key {key!r}")
    if not isinstance(job["transformations"], list):
        raise JobError("a job's transformations are a list of steps")
    for step in job["transformations"]:
        _step_kind(step)


def build_job(spark: SparkSession, job: Mapping, *functions: TableFunction) -> DataFrame:
    """The job's result as a lazy DataFrame: inputs opened, steps applied in order,
    then the caller's table functions.  Nothing is written."""
    _check_job(job)
    inputs = read_inputs(spark, job["input"])
    df = next(iter(inputs.values()))
    for step in job["transformations"]:
        df = apply_step(df, step, inputs)
    for fn in functions:
        df = fn(df)
    return df


def job_result(spark: SparkSession, job: Mapping, *functions: TableFunction) -> DataFrame:
    """Build the job's result for inspection without writing its output."""
    return build_job(spark, job, *functions)


def input_paths(job: Mapping) -> list[str]:
    """The paths a job's inputs read (globs kept)."""
    entries = job["input"] if isinstance(job["input"], list) else [job["input"]]
    return [e if isinstance(e, str) else e.get("path") for e in entries if e]


def run_job(spark: SparkSession, job: Mapping, *functions: TableFunction) -> DataFrame:
    """Build the job's result, write it to the job's output, and return it."""
    if "output" not in job:
        raise JobError("job is missing key 'output'")
    df = build_job(spark, job, *functions)
    write_output(df, job["output"], input_paths(job))
    return df


@contextmanager
def open_job(spark: SparkSession, job: Mapping, *functions: TableFunction) -> Iterator[DataFrame]:
    """``with open_job(spark, job) as df:`` yields the result; the output is written
    when the block ends normally (and not when it raises)."""
    if "output" not in job:
        raise JobError("job is missing key 'output'")
    df = build_job(spark, job, *functions)
    yield df
    write_output(df, job["output"], input_paths(job))


def _resolve_chain_inputs(job: Mapping, written: Mapping[str, str]) -> dict:
    """Turn bare string inputs into source descriptions: a string is a path, aliased
    by its last segment and read in the format of the earlier job that wrote it."""
    resolved = copy.deepcopy(dict(job))
    entries = resolved["input"]
    entries = entries if isinstance(entries, list) else [entries]
    sources = []
    for entry in entries:
        if isinstance(entry, str):
            sources.append({
                "alias": entry.rstrip("/").rsplit("/", 1)[-1],
                "path": entry,
                "format": written.get(entry, DEFAULT_OUTPUT_FORMAT),
            })
        else:
            sources.append(entry)
    resolved["input"] = sources
    return resolved


def run_chain(
    spark: SparkSession,
    jobs: Sequence[Mapping],
    resume: bool = False,
    functions: Mapping[int, Sequence[TableFunction]] | None = None,
) -> list[str]:
    """Run jobs in list order; later jobs may read what earlier ones wrote.

    A job opens its inputs only when it starts, and the first failure stops
    the chain (the exception propagates) while earlier outputs stay.  With
    ``resume=True`` a job whose output already holds a committed result is
    skipped, so a chain that stopped part-way can be started again without
    redoing finished jobs, unless it reads what an earlier job has just
    written anew; an unfinished output holds no commit marker and is
    rewritten in place (Spark's commit protocol keeps a stopped write's files
    out of the committed result).  Jobs that append are always run, since an
    earlier commit marker says nothing about this run.  ``functions`` maps a
    job's index to table functions applied after its steps.  Returns the
    output path of each job, in order.
    """
    written: dict[str, str] = {}
    outputs, fresh = [], set()
    for index, job in enumerate(jobs):
        output = job.get("output") or {}
        path = output.get("path")
        if not path:
            raise JobError(f"job {index} has no output path")
        outputs.append(path)
        fmt = output.get("format", DEFAULT_OUTPUT_FORMAT)
        to_run = _resolve_chain_inputs(job, written)
        if resume and output.get("mode", "error").lower() != "append":
            read = [paths.qualified(spark, paths.without_glob(source["path"])) for source in to_run["input"]]
            # A job may read a part of a renewed output, or a folder that holds it.
            outdated = any(paths.is_within(a, b) or paths.is_within(b, a) for a in read for b in fresh)
            if paths.is_complete_output(spark, path) and not outdated:
                written[path] = fmt
                continue
            if paths.exists(spark, path):
                to_run["output"] = {**output, "mode": "overwrite"}
        run_job(spark, to_run, *((functions or {}).get(index, ())))
        written[path] = fmt
        fresh.add(paths.qualified(spark, path))
    return outputs


def run_job_file(spark: SparkSession, path: str, **params: str) -> list[str]:
    """Run the job, or the list of jobs, in the JSON file ``path`` and return their output paths.

    The file may lie on any storage that Spark reads.  All of it is checked
    before anything is written: a missing file, text that is not JSON, and a
    job without inputs, steps or output path each raise an error.
    """
    text = paths.read_text(spark, path)
    try:
        document = json.loads(document_text(text, **params)) if text.strip()[:1] in ("{", "[") else None
    except json.JSONDecodeError as error:
        raise JobError(f"{path} is not valid JSON: {error}") from error
    if not document:
        raise JobError(f"{path} holds no job")
    jobs = document if isinstance(document, list) else [document]
    for job in jobs:
        _check_job(job, ("input", "transformations", "output"))
        if not isinstance(job["output"], Mapping) or not job["output"].get("path"):
            raise JobError("a job's output needs a path")
    return run_chain(spark, jobs)
