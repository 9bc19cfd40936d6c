"""Reading JSON text strictly.

Spark's JSON reader is lenient by default (single quotes, NaN, ...).  These
options switch every leniency off.  The reader also stops after the first
complete value, so a text is read as the first element of a list whose second
element is an end mark: stray characters behind the text cannot hide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def strict_json_list(text: Column, fields: str) -> Column:
    """``text`` parsed into a list of structs of ``fields`` (DDL), to be judged by ``whole_object``.

    Declare fields as STRING and convert them afterwards: a value of an
    unexpected type then affects no other field.
    """
    listed = F.concat(F.lit("["), text, F.lit(',{"_end":"'), F.md5(text.cast("binary")), F.lit('"}]'))
    return F.from_json(listed, f"ARRAY<STRUCT<{fields}, _end: STRING>>", STRICT_JSON)


def whole_object(listed: Column, text: Column) -> Column:
    """Whether ``text``, which ``listed`` was parsed from, is one JSON object and nothing else; never NULL."""
    marked = F.get(listed, 1).getField("_end") == F.md5(text.cast("binary"))
    found = (F.size(listed) == 2) & F.get(listed, 0).isNotNull() & marked & text.rlike(r"\A[ \t\r\n]*\{")
    return F.coalesce(found, F.lit(False))
