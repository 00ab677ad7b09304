"""A run without end must not keep everything that it has ever read."""

from clicklens.plans import batch, streams
from clicklens.sources import fs
from clicklens.streaming.runner import start_click_job
from tests.conftest import data_root
from tests.helpers import assert_same, spark_rows


def test_finished_segments_go_and_results_stay(spark):
    data_dir = f"{data_root()}/sf0.001"
    lookup = streams._fixed_multiplicity(spark, data_dir)
    read_log = streams._read_log(spark, data_dir)
    run, replay = streams._replay(spark, data_dir, "live-storage", 6, read_log)
    run.forget_every = 1
    held = []

    def look(_):
        held.append(len([n for n in fs.list_names(spark, run.table_path("decoded")) if n.startswith("segment-")]))

    with run:
        for part in ([0, 1, 2, 3], [4, 5]):
            start_click_job(run, replay.stream(), lookup, read_log=read_log)
            run.feed(replay, part, after_each=look)
            run.stop()
        run.flush_open_counts()
    # The newest segment and the one before it, which a restarted query would look at again.
    assert held[:4] == [1, 2, 2, 2]
    counts = batch.url_counts_backfill(spark, data_dir)
    assert_same(spark_rows(run.read("counts"), counts.columns), spark_rows(counts), "counts")
    bad = run.read("quarantine")
    assert_same(spark_rows(bad), spark_rows(batch.quarantine_bad_records(spark, data_dir), bad.columns), "quarantine")
