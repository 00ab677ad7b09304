"""Result topics that can be read back, and the record archive over several runs."""

import json

import pytest
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.plans import batch, duckdb_sql, streams
from clicklens.sources import tables
from clicklens.streaming import archive
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def test_result_topics_read_back_what_was_counted(spark, odd):
    got = streams.result_topics_job(spark, odd).collect()
    assert len({(r.topic, r.partition, r.offset) for r in got}) == len(got)
    per_url = {}
    for r in got:
        fields = json.loads(r.payload)
        assert r["count"] == fields[":count" if r.topic == "counts" else ":total"]
        assert r.url == fields.get(":key")
        if r.topic == "counts":
            per_url.setdefault(r.url, []).append(r)
    assert all(len({r.partition for r in rows}) == 1 for rows in per_url.values())
    want = batch.url_counts_backfill(spark, odd).groupBy("url").agg(F.sum("count").alias("n")).collect()
    assert {url: sum(r["count"] for r in rows) for url, rows in per_url.items()} == {r.url: r.n for r in want}
    totals = batch.sliding_totals_backfill(spark, odd)
    assert sum(r["count"] for r in got if r.topic == "total") <= totals.agg(F.sum("total")).first()[0]


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_archive_matches_the_topic(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = streams.archive_clicks_job(spark, data_dir)
    assert_same(spark_rows(got), duck_rows(duck(data_dir), duckdb_sql("archive_clicks_job"), got.columns))


def test_archive_grows_by_new_records_only(spark, odd, tmp_path):
    """Copies that arrive in a later run, and runs without news, add nothing."""
    source, path, checkpoint = (str(tmp_path / n) for n in ("source", "archive", "checkpoint"))
    records = tables.read_records(spark, odd)

    def run():
        archive.archive_records(spark.readStream.schema(schemas.RECORD).parquet(source), path, checkpoint)
        return spark_rows(archive.archive_contents(archive.read_archive(spark, path)))

    records.where("offset % 3 != 0").write.parquet(source)
    first = run()
    assert run() == first
    records.where("offset % 2 = 0").write.mode("append").parquet(source)
    records.where("offset % 3 = 0").write.mode("append").parquet(source)
    got = run()
    stored = archive.read_archive(spark, path).select(*schemas.RECORD.names)
    assert_same(spark_rows(stored), spark_rows(records.dropDuplicates(schemas.RECORD_KEY)))
    assert run() == got
