"""Validation of landed JSON lines holding person updates.

A line is valid when its text, with surrounding white space and one leading
byte-order mark removed, is a strict JSON object whose ``id`` is an integer
number (negative ones included) or a string of digits and whose ``updated_at`` is absent, null or text
of the form ``YYYY-MM-DD HH:MM:SS``.  Extra fields are ignored.

Parsing uses ``from_json`` with lenient options switched off, so the work stays
inside the JVM.  Every field is read as text: a JSON number read into a string
field keeps its literal spelling, which lets one rule accept ``10`` and
``"10"`` but reject ``1.5`` or ``true``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.strict_json import strict_json_list, whole_object
from jobloom.functions.text import strip_ws

FEED_FIELDS = "id: STRING, firstname: STRING, lastname: STRING, updated_at: STRING"
# The id read as a number: present only when the JSON value is an integer
# token (a digit string or a fraction gives NULL here).
ID_NUMBER = "id: BIGINT"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
BOM = "\ufeff"  # byte-order mark


def cleaned_line(value: str | Column) -> Column:
    """The line with surrounding white space and one leading byte-order mark removed."""
    v = strip_ws(value)
    return strip_ws(F.when(v.startswith(BOM), v.substr(F.lit(2), F.length(v))).otherwise(v))


def parse_feed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``firstname``, ``lastname``, ``updated_at`` and a ``reason`` column.

    ``reason`` is NULL for a valid line and names the first failed rule
    otherwise: ``empty``, ``not_json``, ``not_object``, ``bad_id`` or
    ``bad_updated_at``.  The typed fields are only meaningful for valid lines.
    """
    staged = lines.withColumn("_text", cleaned_line(value_col))
    text, listed = F.col("_text"), F.col("_list")
    # A generator stands between the parse and what follows: a filter on the
    # result would otherwise be moved below it and parse every line again.
    parsed = F.struct(strict_json_list(text, FEED_FIELDS).alias("_list"))
    staged = staged.select("*", F.inline(F.array(parsed)))
    p = F.get(listed, 0)
    raw_id = p.getField("id")
    raw_ts = p.getField("updated_at")
    # Digit text (a digit string or a non-negative integer) is read directly; only
    # other ids pay for the second, typed parse that tells -5 from "-5".
    id_number = F.get(strict_json_list(text, ID_NUMBER), 0).getField("id")
    staged = staged.withColumn(
        "_id_number",
        F.when(raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("bigint")).when(raw_id.isNotNull(), id_number),
    )
    typed_id = F.col("_id_number")
    # Read as a timestamp without time zone directly, so no wall time is shifted
    # by the session's time zone (for example inside a daylight-saving gap).
    typed_ts = F.when(raw_ts.rlike(TIMESTAMP_TEXT), raw_ts.try_cast("timestamp_ntz"))
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(listed.isNull() | (F.size(listed) != 2) | p.isNull(), F.lit("not_json"))
        .when(~whole_object(listed, text), F.lit("not_object"))
        .when(typed_id.isNull(), F.lit("bad_id"))
        .when(raw_ts.isNotNull() & typed_ts.isNull(), F.lit("bad_updated_at"))
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn("id", typed_id)
        .withColumn("firstname", p.getField("firstname"))
        .withColumn("lastname", p.getField("lastname"))
        .withColumn("updated_at", typed_ts)
        .drop("_text", "_list", "_id_number")
    )
