import pytest

from jobloom.operators.columns import flatten_structs
from jobloom.operators.profile import profile_columns
from jobloom.plans import reports
from jobloom.plans.tables import table
from tests.compare import duckdb_rows


def test_counts_of_a_small_table(spark):
    df = spark.createDataFrame(
        [("a", (1, None), [1]), (" \t", (1, "x"), None), (None, None, None), ("", (2, ""), [2]), ("a", (None, "y"), [3])],
        "s string, p struct<n: int, t: string>, list array<int>",
    )
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert found == {"s": (5, 1, 2, 3), "p.n": (5, 2, 0, 2), "p.t": (5, 2, 1, 3)}
    assert [tuple(r)[1:] for r in profile_columns(df.where("false")).collect()] == [(0, 0, 0, 0)] * 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_input_quality_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = {(r.table_name, r.column_name): r for r in reports.input_quality_profile(spark, data_dir).collect()}
    for name in {key[0] for key in found}:
        columns = flatten_structs(table(spark, data_dir, name)).columns
        assert [c for t, c in found if t == name] == columns
        counts = ", ".join(f"count({c}), count(DISTINCT {c})" for c in columns)
        (exact,) = duckdb_rows(f"SELECT count(*), {counts} FROM {name}", data_dir)[1]
        for i, column in enumerate(columns):
            row, filled, distinct = found[name, column], *exact[1 + 2 * i : 3 + 2 * i]
            assert (row.row_count, row.null_count) == (exact[0], exact[0] - filled)
            assert abs(row.distinct_est - distinct) <= max(1, 0.05 * distinct)
