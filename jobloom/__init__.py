"""jobloom: declarative batch data jobs on Apache Spark.

A job is a small document that names its inputs, lists steps written as Spark
SQL expressions (derive, drop, rename, flatten, join, deduplicate, aggregate)
and describes one output.  Every step is also a plain DataFrame function, so a
job is nothing more than a chain of DataFrame calls that Catalyst plans as one
query.
"""

from jobloom.operators.columns import derive_column, drop_column, flatten_structs, rename_columns
from jobloom.operators.dedupe import dedupe
from jobloom.plans.jobs import build_job, job_result, open_job, run_chain, run_job
from jobloom.sources.readers import read_inputs, read_source
from jobloom.sources.writers import write_output

__all__ = [
    "build_job",
    "dedupe",
    "derive_column",
    "drop_column",
    "flatten_structs",
    "job_result",
    "open_job",
    "read_inputs",
    "read_source",
    "rename_columns",
    "run_chain",
    "run_job",
    "write_output",
]
