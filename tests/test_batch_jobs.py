"""Every batch job equals its DuckDB statement on the stored tables."""

import pytest

from clicklens.plans import batch, duckdb_sql, reports
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def test_long_lookup_lists_give_the_same_pairs(spark, odd):
    """With no broadcast allowed, the shuffle join comes last, so a hot URL can be split."""
    pairs = batch.join_lookup(spark, odd, max_broadcast_rows=0)
    assert_same(spark_rows(pairs), duck_rows(duck(odd), duckdb_sql("join_lookup"), pairs.columns))


def test_lags_are_the_same_in_small_blocks(spark, odd):
    report = reports.watermark_delay_report(spark, odd, block=100)
    assert_same(spark_rows(report), duck_rows(duck(odd), duckdb_sql("watermark_delay_report"), report.columns))
