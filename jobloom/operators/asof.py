"""As-of joins: each row with the record that was valid at its time.

Both tables are merged into one sequence by key and time, and the last record
is carried forward to the rows behind it.  That reads every row once, whereas a
range join would compare each row with all records of its key.  A key with very
many rows is cut into chunks by :func:`jobloom.operators.sequence.carry_forward`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.columns import named_column
from jobloom.operators.sequence import carry_forward


def asof_join(
    rows: DataFrame,
    records: DataFrame,
    rows_key: str,
    records_key: str,
    rows_time: str,
    records_time: str,
    columns: Sequence[str],
    chunks: int | None = None,
) -> DataFrame:
    """``rows`` with the ``columns`` of the latest of ``records`` not after each row's time.

    A row and a record belong together when their keys are equal.  The record's
    columns replace columns of the same name; they are null where no record is
    old enough, and for rows without key or time.  Records without key or time
    never count.  Of records equal in key and time, the one with the greatest
    ``columns`` counts, nulls being least; choose another one beforehand with
    ``dedupe``.  No row is lost or repeated.
    """
    names = {c.lower() for c in columns}
    kept = [c for c in rows.columns if c.lower() not in names]
    record = F.struct(*[named_column(records, c).alias(c) for c in columns])
    found = records.select(
        named_column(records, records_key).alias("key"), named_column(records, records_time).alias("time"), record.alias("record")
    ).where("key IS NOT NULL AND time IS NOT NULL")
    # One record for each time, as later ones of equal time would only be passed over.
    found = found.groupBy("key", "time").agg(F.max("record").alias("record")).select(
        "key", "time", F.lit(0).alias("place"), F.lit(None).cast(rows.select(F.struct(*_all(rows, kept)).alias("row")).schema["row"].dataType).alias("row"), "record"
    )
    asked = rows.select(
        named_column(rows, rows_key).alias("key"), named_column(rows, rows_time).alias("time"), F.struct(*_all(rows, kept)).alias("row")
    )
    # Rows that cannot match take no part, however many there are.
    matchable = F.col("key").isNotNull() & F.col("time").isNotNull()
    none = F.lit(None).cast(found.schema["record"].dataType).alias("record")
    merged = found.union(asked.where(matchable).select("key", "time", F.xxhash64("row").alias("place"), "row", none))
    # Records come first among rows of equal time.
    order = ["time", F.col("row").isNotNull(), "place"]
    valid = carry_forward(merged, ["key"], order, "record", "valid", chunks).where("row IS NOT NULL").select("row", F.col("valid").alias("record"))
    return valid.union(asked.where(~matchable).select("row", none)).select(
        *[F.col("row")[c].alias(c) for c in kept], *[F.col("record")[c].alias(c) for c in columns]
    )


def _all(df: DataFrame, names: Sequence[str]) -> list:
    return [named_column(df, c).alias(c) for c in names]
