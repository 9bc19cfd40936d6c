import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobloom.llm.manifest import Manifest, absorb, row_digest
from jobloom.llm.manifest import _START as START


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fan_out):
    """Root and, for every leaf, the digests beside its way to the root."""
    nodes, beside = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    beside[i] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(sha("".join(d for d, _ in run)), sum((below for _, below in run), [])) for run in runs]
    return nodes[0][0], beside


def plain_root(parts, fan_out):
    """Root, and subroot and proof of every row, of lists of digests."""
    subs = [plain_tree(leaves, fan_out) for leaves in parts]
    root, over = plain_tree([sub for sub, _ in subs], fan_out)
    return root, [[(sub, beside + top) for beside in below] for (sub, below), top in zip(subs, over)]


def test_states_are_those_of_sha256():
    message = bytes(range(64))
    padding = np.array([1 << 31, *[0] * 14, 512], dtype=np.uint32)[:, None]
    blocks = np.frombuffer(message, dtype=">u4").astype(np.uint32)[:, None]
    end = absorb(absorb(START[:, None], blocks), padding)
    assert end.astype(">u4").T.tobytes() == hashlib.sha256(message).digest()


@pytest.mark.parametrize("fan_out, levels", [(2, 12), (2, 2), (3, 1)])
def test_every_fold_equals_a_new_tree(spark, tmp_path, fan_out, levels):
    rng = random.Random(fan_out * levels)
    rows = [(i, rng.choice(["de", "en", "en", "en", None, "é", "z"]), rng.choice([None, i, 7])) for i in range(60)]
    rows += [(100, "lone", 1), (None, "en", 5), (None, "en", 5), (3, "en", 0), (3, "en", 0)]
    df = spark.createDataFrame(rows, "id long, part string, root long")
    df = df.withColumn("leaf", row_digest(["id", "part", "root"])).withColumn("got", F.when(F.col("root") > 5, row_digest(["id", "part"])))
    manifest = Manifest(str(tmp_path / "m"), fan_out, levels)
    manifest.write(df.repartition(7), ["id"], part_col="part")
    found = manifest.fold(spark, "got")
    assert found.columns == ["id", "part", "leaf", "got", "subroot", "root", "proof", "folded_root"]
    found = found.collect()

    def text(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    order = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0] is not None, r[0] or 0, text(*r)))
    names = list(dict.fromkeys(r[1] for r in order))
    parts = [[text(*r) for r in order if r[1] == name] for name in names]
    root, proofs = plain_root(parts, fan_out)
    expected = []
    for p, name in enumerate(names):
        for i, row in enumerate(r for r in order if r[1] == name):
            new = text(*row[:2]) if (row[2] or 0) > 5 else text(*row)
            changed = [[*leaves] for leaves in parts]
            changed[p][i] = new
            expected.append((text(*row), proofs[p][i][0], root, "".join(proofs[p][i][1]), plain_root(changed, fan_out)[0]))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"].hex(), r["folded_root"]) for r in found) == sorted(expected)


def test_empty_and_single(spark, tmp_path):
    df = spark.createDataFrame([(1, sha("a"))], "id long, leaf string")
    manifest = Manifest(str(tmp_path / "none"))
    manifest.write(df.where("false"), ["id"])
    assert manifest.fold(spark).isEmpty()
    manifest = Manifest(str(tmp_path / "one"))
    manifest.write(df, ["id"])
    (row,) = manifest.fold(spark).collect()
    assert row.asDict() == {"id": 1, "leaf": sha("a"), "subroot": sha("a"), "root": sha("a"), "proof": b"", "folded_root": sha("a")}
