"""Web archives (WARC) written and read in parallel.

An archive file is a row of gzip members, one for each record.  Files are
written and read through Spark's text source with a delimiter of our choice,
so any storage that Spark reaches will do, and one large file is read by many
tasks: each scans its range of bytes for the gzip magic, checks that a WARC
record really starts there, and owns the records that start in its range.
Spark unpacks files named ``.gz`` itself, each in one task; their records are
told apart by their stated lengths.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.rows import quoted

MAGIC = b"\x1f\x8b\x08"
#: What every record begins with once it is unpacked.
VERSION = b"WARC/"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_PARTS = f"{_FIELDS}, part binary, file string, block long, place int"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean(value: str) -> str:
    return " ".join(value.split())


def record_member(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{_clean(record_id)}>",
        f"WARC-Target-URI: {_clean(uri)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{_clean(refers_to)}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for every row of ``pages`` to new files under ``path``.

    The payload is the text in UTF-8, null as empty.  Of rows with equal
    payloads, that of smallest id is written as response and the others as
    revisits that refer to it.  Of fully equal rows, one counts as the first.
    A missing id is largest.  The date is a constant, so equal pages give
    equal files.
    """
    payload = F.coalesce(F.col(quoted(payload_col)), F.lit(""))
    rows = pages.select(
        F.col(quoted(id_col)).alias("id"),
        F.coalesce(F.col(quoted(uri_col)), F.lit("")).alias("uri"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = F.struct(F.col("id").isNull().alias("no_id"), "id")
    # Only rows equal in id and payload need their row number to tell the first.
    firsts = (
        rows.groupBy("digest", order.alias("order"))
        .agg(F.count("*").alias("n"), F.min("row").alias("row"))
        .groupBy("digest")
        .agg(F.min(F.struct("order", "n", "row")).alias("first"))
        .select("digest", F.col("first.order.id").alias("first_id"), F.col("first.n").alias("n"), F.col("first.row").alias("first_row"))
    )
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & ((F.col("n") == 1) | (F.col("row") == F.col("first_row")))
    decided = rows.join(firsts.hint("shuffle_hash"), "digest").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"),
        "uri",
        F.col("payload").cast("binary").alias("payload"),
        F.when(~is_first, F.coalesce(F.col("first_id").cast("string"), F.lit(""))).alias("refers_to"),
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256).to_pydict()
                made = [record_member(*row) for row in zip(part["id"], part["uri"], part["payload"], part["refers_to"])]
                # The writer ends every line with a zero byte.  A member ends with the
                # high byte of its length, which is zero below 16 MB; where it is not,
                # the zero is padding between members, which gzip allows.
                yield pa.RecordBatch.from_arrays([pa.array([m.removesuffix(b"\0") for m in made], pa.binary())], names=["value"])

    lines = decided.mapInArrow(members, "value binary").select(F.col("value").cast("string").alias("value"))
    lines.write.option("lineSep", "\0").mode("errorifexists").text(path)


def _starts_record(data: bytes) -> bool:
    """Whether ``data`` begins with a gzip member that holds a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data[:512], len(VERSION)) == VERSION
    except zlib.error:
        return False


def _record(data: bytes) -> tuple | None:
    """The fields of the record in the gzip member ``data``; None if the member is not complete."""
    unpacker = zlib.decompressobj(31)
    try:
        content = unpacker.decompress(data)
    except zlib.error:
        return None
    return _unpacked_record(content) if unpacker.eof else None


def _header(head: bytes) -> dict[str, str]:
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _unpacked_record(content: bytes) -> tuple:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _header(head)
    block = rest[: int(fields.get("content-length", 0))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
        if fields.get("warc-type") == "revisit":
            stated = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            length = int(stated[0]) if stated else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    if fields.get("warc-type") != "revisit":
        digest = payload_digest(payload)
    name = lambda value: value and value.removeprefix("<urn:record:").removesuffix(">")
    return (
        name(fields.get("warc-record-id")), fields.get("warc-type"), fields.get("warc-target-uri"),
        name(fields.get("warc-refers-to")), digest or None, length, payload,
    )


def _read_ranges(batches: Iterator[pa.RecordBatch], only_cut: bool) -> Iterator[pa.RecordBatch]:
    """Records that lie in one range of bytes, and the parts of those that do not.

    Rows are what stands between two magics, in order, with the file and the
    start of the range.  Where no record starts after a magic, those three
    bytes are part of the compressed data and the record goes on.
    """
    names = [field.split()[0] for field in _PARTS.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in _PARTS.split(", ")])
    place, open_parts, started = None, [], False

    def close() -> list[tuple]:
        data = b"".join(open_parts)
        if not data:
            return []
        record = _record(data) if started else None
        if record is not None:
            return [] if only_cut else [record + (None,) * 4]
        return [(None,) * 7 + (data, *place, int(started))]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part, found = batch.slice(begin, 256).to_pydict(), []
            for value, file, block in zip(part["value"], part["file"], part["block"]):
                if (file, block) != place:
                    found += close()
                    place, open_parts, started = (file, block), [], False
                    if block == 0:
                        # What a file has before its first magic; nothing, as a rule.
                        open_parts = [value] if value else []
                        continue
                data = MAGIC + value
                if _starts_record(data):
                    # A record that another one follows in this range is whole.
                    if not (only_cut and started):
                        found += close()
                    open_parts, started = [data], True
                else:
                    open_parts.append(data)
            yield pack(found)
    if place is not None:
        yield pack(close())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload``; digest and length are
    those of the full payload, also for a revisit, whose own payload is empty.
    A record that a chance magic cuts at the border of two ranges is put
    together from its parts.  Data that is no record is left out.  A file whose
    name ends in ``.gz`` is read by one task, as Spark unpacks it first.
    """
    unpacked = F.col("_metadata.file_name").endswith(".gz")

    def pieces(separator: bytes, chosen: Column) -> DataFrame:
        text = spark.read.option("encoding", "ISO-8859-1").option("lineSep", separator.decode("latin-1")).text(path)
        return text.where(chosen).select(
            F.col("value").cast("binary").alias("value"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
        )

    lines = pieces(MAGIC, ~unpacked)
    columns = [field.split()[0] for field in _FIELDS.split(", ")]
    whole = lines.mapInArrow(lambda batches: _read_ranges(batches, False), _PARTS).where("file IS NULL")
    cut = lines.mapInArrow(lambda batches: _read_ranges(batches, True), _PARTS)
    joined = (
        cut.groupBy("file")
        .agg(F.sort_array(F.collect_list(F.struct("block", F.col("place"), "part"))).alias("parts"))
        .select("parts")
        .mapInArrow(_join_parts, _FIELDS)
    )
    return whole.select(*columns).union(joined).union(pieces(VERSION, unpacked).mapInArrow(_read_unpacked, _FIELDS))


def _pack(found: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    columns = list(zip(*found)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _read_unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of whole unpacked files, whose rows are what stands between two ``VERSION``, in order.

    Those inside a record are part of it, until its header and stated length are complete.
    """
    place, parts, missing = None, [], None
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part, found = batch.slice(begin, 256).to_pydict(), []
            for value, file in zip(part["value"], part["file"]):
                if file != place:
                    # What a file has before its first record; nothing, as a rule.
                    place, parts, missing = file, [], None
                    continue
                parts.append(VERSION + value)
                if missing is None:
                    parts = [b"".join(parts)]
                    head, end, rest = parts[0].partition(b"\r\n\r\n")
                    if not end:
                        continue
                    missing = int(_header(head).get("content-length", 0)) - len(rest)
                else:
                    missing -= len(parts[-1])
                if missing <= 0:
                    found.append(_unpacked_record(b"".join(parts)))
                    parts, missing = [], None
            yield _pack(found)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put records together whose parts lie in successive ranges of a file."""
    for batch in batches:
        found = []
        for parts in batch.column(0).to_pylist():
            data = b""
            for part in [*parts, {"place": 1, "part": b""}]:
                if part["place"]:
                    record = _record(data) if data else None
                    found += [record] if record else []
                    data = b""
                data += part["part"]
        yield _pack(found)
