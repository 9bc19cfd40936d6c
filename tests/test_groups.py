import random

from jobloom.operators.groups import connected_groups, shared_value_links


def plain_groups(pairs):
    ids, owners = {i: i for i, _ in pairs if i is not None}, {}

    def root(i):
        while ids[i] != i:
            i = ids[i]
        return i

    for i, value in pairs:
        if i is not None and value is not None:
            a, b = sorted((root(i), root(owners.setdefault(value, i))))
            ids[b] = a
    return {i: root(i) for i in ids}


def test_groups_through_shared_values(spark):
    rng = random.Random(4)
    pairs = [(rng.choice([*range(120), None]), rng.choice([*"abc", *map(str, range(150)), None])) for _ in range(160)]
    pairs += [(1000 + i, "everyone") for i in range(300)] + [(i, f"x{i}") for i in range(2000, 2010)]
    df = spark.createDataFrame(pairs, "id long, `mail.key` string")
    links = shared_value_links(df, "id", "mail.key")
    assert links.count() <= len(pairs)
    found = {r.id: r.group_id for r in connected_groups(links).collect()}
    expected = plain_groups(pairs)
    assert {i: found.get(i, i) for i in expected} == expected


def test_a_long_chain_in_order_is_one_group(spark):
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    assert connected_groups(chain).selectExpr("min(group_id)", "max(group_id)", "count(*)").first() == (0, 0, 3001)
    assert connected_groups(chain.where("a < 0")).isEmpty()
