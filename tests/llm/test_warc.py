import base64
import glob
import gzip
import hashlib
import os
import random
import zlib

from jobloom.llm import warc

# Pages made up for the tests.
PAGES = [
    (1, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (3, None, None), (4, "http://a/4", ""),
    (5, "http://a/5", "é" * 50_000), (5, "http://a/5", "é" * 50_000), (None, "http://a/ x\n", "<p>one</p>"), (6, "u", "WARC/1.1\r\n\r\n"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_and_revisits(spark, workdir):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(df, f"{workdir}/a")
    rows = warc.read_archive(spark, f"{workdir}/a").collect()
    assert sorted((r["record_id"], r["payload_digest"], r["payload_bytes"]) for r in rows) == sorted(
        (str(i or ""), digest(html), len((html or "").encode())) for i, _, html in PAGES
    )
    types = sorted((r["record_id"], r["record_type"], r["refers_to"]) for r in rows if r["record_id"] != "5")
    assert types == [("", "revisit", "1"), ("1", "response", None), ("2", "revisit", "1"), ("3", "response", None), ("4", "revisit", "3"), ("6", "response", None)]
    assert sorted(r["record_type"] for r in rows if r["record_id"] == "5") == ["response", "revisit"]
    assert {r["payload"].decode() for r in rows if r["record_type"] == "response"} == {html or "" for _, _, html in PAGES}
    warc.write_archive(df.where("false"), f"{workdir}/none")
    assert warc.read_archive(spark, f"{workdir}/none").isEmpty()


def test_files_are_ordinary_gzip(spark, workdir):
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), f"{workdir}/a")
    content = b"".join(gzip.decompress(open(f, "rb").read()) for f in glob.glob(f"{workdir}/a/part-*"))
    assert content.count(b"WARC/1.1\r\nWARC-Type") == len(PAGES)


def test_any_split_size_gives_every_record_once(spark, workdir):
    """Stored, uncompressed members full of gzip magics; ranges end inside them."""
    rng = random.Random(1)
    os.makedirs(f"{workdir}/a")
    texts = []
    with open(f"{workdir}/a/x.warc", "wb") as file:
        for i in range(60):
            payload = b"".join(rng.choice([warc.MAGIC, b"abc", b"\0\n", os.urandom(5)]) for _ in range(rng.randrange(400)))
            packer = zlib.compressobj(0, zlib.DEFLATED, 31)
            head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n"
            file.write(packer.compress(head.encode() + payload + b"\r\n\r\n") + packer.flush())
            texts.append((str(i), payload))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in (257, 1000, 4099, 1_000_000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", 1)
            rows = warc.read_archive(spark, f"{workdir}/a").collect()
            assert sorted((r["record_id"], bytes(r["payload"])) for r in rows) == sorted(texts), size
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_named_gz_are_read_whole(spark, workdir):
    """Members as other tools write them, with record starts inside payloads and addresses, beside a file of another name."""
    rng = random.Random(3)
    os.makedirs(f"{workdir}/a")
    expected = []
    for name in ("x.warc.gz", "y.warc.gz", "z.warc"):
        with open(f"{workdir}/a/{name}", "wb") as file:
            for i in range(300):
                html = "".join(rng.choice(["WARC/", "WWARC/1.1\r\n\r\n", "é", "\r\n\r\n", "\n", "abc"]) for _ in range(rng.randrange(60)))
                file.write(warc.record_member(f"{name}{i}", f"http://a/WARC/{i}", html.encode(), None))
                expected.append((f"{name}{i}", f"http://a/WARC/{i}", digest(html), html.encode()))
    rows = warc.read_archive(spark, f"{workdir}/a").collect()
    assert sorted((r["record_id"], r["target_uri"], r["payload_digest"], bytes(r["payload"])) for r in rows) == sorted(expected)
    assert warc.read_archive(spark, f"{workdir}/a/x.warc.gz").count() == 300
