"""Column steps: derive, drop, rename and flatten.

Each is a single projection, so Catalyst merges consecutive steps into one
``Project`` and prunes every column a later step does not need.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

log = logging.getLogger(__name__)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def named_column(df: DataFrame, name: str | Column) -> Column:
    """Column ``name`` of ``df``: one with exactly that name, dots included, or else ``alias.column`` or a struct field."""
    if isinstance(name, Column):
        return name
    return _quoted(name) if name in df.columns else F.col(name)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def derive_column(df: DataFrame, name: str, expression: str | Column) -> DataFrame:
    """Add column ``name`` from a Spark SQL expression, or replace it in place.

    Later steps see the new value, because each derive is its own projection.
    """
    value = F.expr(expression) if isinstance(expression, str) else expression
    return df.withColumn(name, value)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop one column; ``alias.column`` picks one side of a join.

    A name that matches no column changes nothing; an ambiguous one raises.
    """
    return df.drop(F.col(name))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename many columns at once, swaps included, keeping order and values.

    Keys that match no column are ignored and matching is case-sensitive.  A
    mapping whose result repeats a name, including a clash with a column that
    is not renamed, raises ``ValueError``.
    """
    targets = [mapping.get(c, c) for c in df.columns]
    if len(set(targets)) != len(targets):
        clashes = sorted({t for t in targets if targets.count(t) > 1})
        raise ValueError(f"renaming would repeat column names: {clashes}")
    return df.select(
        *[_quoted(c).alias(mapping[c]) if c in mapping else _quoted(c) for c in df.columns]
    )


def _is_nested(data_type) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Lift the scalar fields of struct columns one level, named ``parent.child``.

    Scalar columns stay as they are.  Arrays, maps and structs nested inside a
    struct are left out, and each omission is logged.  A struct without scalar
    fields disappears.  Output names hold a literal dot, so refer to them with
    backticks.  The row count never changes.
    """
    selected: list[Column] = []
    names: list[str] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for child in field.dataType.fields:
                flat_name = f"{field.name}.{child.name}"
                if _is_nested(child.dataType):
                    log.info("flatten_structs omitted column %s", flat_name)
                    continue
                selected.append(_quoted(field.name).getField(child.name).alias(flat_name))
                names.append(flat_name)
        elif _is_nested(field.dataType):
            log.info("flatten_structs omitted column %s", field.name)
        else:
            selected.append(_quoted(field.name))
            names.append(field.name)
    if len(set(names)) != len(names):
        raise ValueError(f"flattening would repeat column names: {sorted(names)}")
    return df.select(*selected)
