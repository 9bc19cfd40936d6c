"""Each query with reference SQL gives the same multiset of rows as DuckDB running
that SQL over the same tables."""

from pathlib import Path

import pytest

from jobloom.plans import described, derivations, history, market, matching, reports, residents, storage, versions
from tests.compare import diff_multisets

SQL_DIR = Path(__file__).resolve().parent.parent / "jobloom" / "plans" / "sql"
MODULES = (reports, derivations, versions, matching, residents, storage, described, history, market)


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, sql_file, folder):
    data_dir = f"{data_root}/{folder}"
    problems = diff_multisets(_query(sql_file.stem)(spark, data_dir), sql_file.read_text(), data_dir)
    assert not problems, problems
