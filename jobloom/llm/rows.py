"""Adding columns computed in Python from one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_ROWS = 512


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores appended until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def add_text_columns(
    df: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], Callable[[list[str | None]], Iterable[tuple]]],
) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields``, computed from column ``text``.

    ``start`` runs once per task and returns a function from a list of texts to
    one tuple per text.  A new column replaces an input column of its name.
    Texts travel in Arrow batches and are handed on in short slices, so a task
    holds few Python strings at a time.
    """
    new = StructType.fromDDL(fields)
    replaced = {f.name.lower() for f in new}
    kept = [c for c in df.columns if c.lower() not in replaced]
    source = free_name(df.columns, "_text")
    columns = [F.col(quoted(c)) for c in kept]
    at = kept.index(text) if text in kept else len(kept)
    if at == len(kept):
        columns.append(F.col(quoted(text)).alias(source))
    rows = df.select(*columns)
    schema = StructType(rows.schema.fields[: len(kept)] + new.fields)
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for begin in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(begin, _SLICE_ROWS)
                results = list(zip(*compute(part.column(at).to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    part.columns[: len(kept)]
                    + [pa.array(values, field.type) for values, field in zip(results, arrow)],
                    names=schema.names,
                )

    return rows.mapInArrow(run, schema)
