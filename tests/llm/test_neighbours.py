import numpy as np

from jobloom.llm import neighbours
from jobloom.llm.neighbours import linked_vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(150, 16)))
    for base in vectors[:10]:
        vectors += [base + rng.normal(0, 0.12, 16) for _ in range(rng.integers(1, 12))]
    vectors += [vectors[0] + rng.normal(0, 0.05, 16) for _ in range(40)] + [vectors[3]] * 5
    rows = [(i, np.float32(v).tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    df = spark.createDataFrame([(*r, "s") for r in rows], "vec_id long, embedding array<float>, label int, component string")
    got = {r["id"]: r for r in linked_vectors(df, neighbours=6, tables=3).collect()}
    assert len(got) == len(rows)
    unit = np.array([np.array(v, float) for _, v, _ in rows[: len(vectors)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.where(linked, root, len(unit)).min(axis=1)
    exact = [got[i]["n_links"] == linked[i].sum() - 1 and got[i]["component"] == root[i] for i in range(len(unit))]
    assert np.mean(exact) >= 0.95
    assert all(got[i]["n_links"] <= linked[i].sum() - 1 for i in range(len(unit)))
    assert all(got[i]["n_links"] == 0 and got[i]["component"] == i for i in got if i >= 1000)
    assert linked_vectors(df.where("false")).isEmpty()


def test_crowd_of_linked_vectors_is_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(5)
    crowd = rng.normal(size=16) + rng.normal(0, 0.15, (300, 16))
    unit = crowd / np.linalg.norm(crowd, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    rows = [(i, v.tolist(), "a") for i, v in enumerate(crowd)] + [(900, crowd[7].tolist(), "a")]
    got = {r["id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    full = [i for i in range(300) if linked[i] >= 12]
    assert len(full) > 200
    assert all(got[i]["n_links"] == linked[i] + (i == 7 or unit[i] @ unit[7] >= 0.93) for i in full)
    assert all(got[i]["component"] == 0 for i in full)
    assert got[900] == (900, got[7]["n_links"], 0)


def test_links_between_two_crowds_are_found(spark):
    """Every vector has more close ones in its own crowd than its list holds, and links with all of the other crowd."""
    rng = np.random.default_rng(8)
    a, b = np.eye(16)[0], 0.95 * np.eye(16)[0] + np.sqrt(1 - 0.95**2) * np.eye(16)[1]
    crowds = np.concatenate([centre + rng.normal(0, 0.00001, (60, 16)) for centre in (a, b)])
    rows = [(i, v.tolist(), "a") for i, v in enumerate(crowds)] + [(500 + i, v.tolist(), "b") for i, v in enumerate(crowds[:60])]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted(map(tuple, got)) == [(i, 119, 0) for i in range(120)] + [(500 + i, 59, 500) for i in range(60)]


def test_links_are_exact_when_the_audit_never_passes(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(60, 8)).repeat(4, axis=0) + rng.normal(0, 0.15, (240, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.where(linked, root, len(unit)).min(axis=1)
    df = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    expected = [(i, linked[i].sum() - 1, root[i]) for i in range(len(unit))]
    for settings in ({"rounds": 0, "tables": 1}, {"rounds": 1, "min_recall": 2.0}):
        assert sorted(map(tuple, linked_vectors(df, neighbours=2, **settings).collect())) == expected
