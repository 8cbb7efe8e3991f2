"""Column profiles against DuckDB over the same stored tables, and on odd made-up rows."""

import duckdb
import pytest

from tradelens import jobs
from tradelens.sources.tables import table_path


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_stored_datasets(spark, request, which):
    folder = request.getfixturevalue(which)
    found = {(r.dataset, r.column_name): r for r in jobs.profile_table(spark, folder).collect()}
    assert {d for d, _ in found} == set(jobs.DATASET_SOURCES)
    assert found["customers", "income"].missing == 0
    assert found["products", "rating"].mean is not None
    for column, kind in (("sales", "DOUBLE"), ("region", None), ("row_id", "BIGINT"), ("product_name", None)):
        number = f"avg({column}), min({column}), max({column})" if kind else "NULL, NULL, NULL"
        wanted = duckdb.sql(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}), {number} "
                            f"FROM read_parquet('{table_path(folder, 'order_lines')}')").fetchall()[0]
        row = found["sales", column]
        assert (row.rows, row.missing, row.distinct_values) == wanted[:3]
        assert (row.mean, row.min, row.max) == (pytest.approx(wanted[3:]) if kind else wanted[3:])
