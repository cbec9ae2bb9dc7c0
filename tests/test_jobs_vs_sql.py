"""Every job with a SQL statement of its result, against DuckDB."""

import os

import pytest

from compare import compare, duckdb_views
from pricefold import jobs, sql

JOBS = {
    "price_stats": jobs.price_stats_job,
    "top_products": jobs.top_products_job,
    "strip_blank": jobs.strip_blank_audit,
    "parse_int": jobs.parse_int_audit,
    "parse_price": jobs.parse_price_audit,
}
QUERIES = sql.oracle_queries()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, folder, duck, name):
    job = JOBS.get(name) or getattr(jobs, name)
    ok, message = compare(job(spark, folder), duck, QUERIES[name])
    assert ok, message
