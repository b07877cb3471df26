"""Every report job against its reference SQL, run by DuckDB over the same tables."""

import pytest
from support import diff, duck, duck_rows, spark_rows

from scanledger.plans import reference_sql, reports, store_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", reference_sql.names())
def test_report_matches_reference_sql(spark, store, name):
    job = getattr(reports, name, None) or getattr(store_jobs, name)
    df = job(spark, store)
    cols, expected = duck_rows(duck(store), reference_sql.statement(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
