"""Start, feed, stop and resume the click job's streaming queries.

:class:`StreamRun` owns one run folder under the session's checkpoint
directory. Every output is its own query with its own checkpoint and its own
:class:`~clicklens.streaming.sinks.BatchTableSink`, so stopping or failing one
leaves the others untouched, and a query started again on the same
checkpoint resumes after its last committed micro-batch.

For a finite replay, :meth:`StreamRun.flush_open_counts` ends the input:
processing time moves past every window once the input is exhausted, so the
windows still open in a query's state are final. They are read from the
checkpoint with Spark's state data source and stored as one last batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators.messages import encode_counts
from clicklens.sources import fs
from clicklens.sources.replay import StoredTopic, TopicReplay
from clicklens.settings import DEFAULTS, JobParams
from clicklens.sources.topics import TopicLog
from clicklens.streaming.jobs import DECODED_SCHEMA, Output, click_job_outputs, decoder_output
from clicklens.streaming.sinks import BatchTableSink, PassingTable

# Open windows live in RocksDB on the executors' disks, so they may outgrow
# memory; each micro-batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def folder_and_file(path: str) -> Column:
    """The end of a path. Slices written together have files of the same names, in folders of their own."""
    return F.regexp_extract(path, "[^/]+/[^/]+$", 0)


class StreamRun:
    """Queries of one job run, their checkpoints and their stored outputs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger: str = "2 seconds",
        state_partitions: int | None = None,
        kafka_servers: str | None = None,
        topics_root: str | None = None,
        forget_every: int | None = None,
    ):
        """With ``topics_root``, outputs with a topic append every micro-batch to its stored topic there.

        With ``forget_every``, tables between queries lose what all their
        readers have finished, each time after so many micro-batches. A run
        without end needs this; by default such tables are kept whole.
        """
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.trigger = trigger
        # A query's state partition count is fixed by its first run; size it
        # to the cluster's task slots unless the caller chooses.
        self.state_partitions = state_partitions or spark.sparkContext.defaultParallelism
        self.kafka_servers = kafka_servers
        self.topics_root = topics_root
        self.forget_every = forget_every
        # Queries that read a table between queries, by its name.
        self.readers: dict[str, list[str]] = {}
        self.outputs: dict[str, Output] = {}
        self.sinks: dict[str, BatchTableSink] = {}
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, *exc) -> None:
        # Never leave queries running behind a failed step.
        self.stop()

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    @property
    def writer(self) -> str:
        """Name of this run's saved progress among the writers of a topic."""
        return self.folder.rsplit("/", 1)[-1]

    def table_path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def table_files(self, name: str) -> str:
        """What to read of a table between queries."""
        return f"{self.table_path(name)}/segment-*" if self.forget_every else self.table_path(name)

    def table_stream(self, name: str, schema) -> DataFrame:
        """Stream the rows a ``table`` output commits, batch by batch, exactly once."""
        return self.spark.readStream.schema(schema).parquet(self.table_files(name))

    def sink(self, name: str, attempt: str = "out") -> BatchTableSink:
        output = self.outputs[name]
        log = TopicLog(self.spark, self.topics_root, output.topic, self.writer) if self.topics_root and output.topic else None
        return BatchTableSink(
            f"{self.folder}/{attempt}/{name}",
            topic=output.topic,
            kafka_servers=self.kafka_servers,
            echo=output.echo,
            log=log,
            spread=output.spread,
        )

    def start(
        self,
        outputs: list[Output],
        checkpoints: dict[str, str] | None = None,
        attempt: str = "out",
    ) -> dict[str, StreamingQuery]:
        """Start one query per output; ``checkpoints`` may point to copied progress."""
        with self._state_settings():
            for output in outputs:
                self.outputs[output.name] = output
                location = (checkpoints or {}).get(output.name, self.checkpoint(output.name))
                writer = output.frame.writeStream.queryName(f"{output.name}-{time.monotonic_ns()}").outputMode(
                    output.mode
                )
                if output.kind == "table" and self.forget_every:
                    done = partial(self.finished_segments, output.name)
                    writer = writer.foreachBatch(PassingTable(self.spark, self.table_path(output.name), self.forget_every, done))
                elif output.kind == "table":
                    writer = writer.format("parquet").option("path", self.table_path(output.name))
                else:
                    sink = self.sink(output.name, attempt)
                    self.sinks[output.name] = sink
                    writer = writer.foreachBatch(sink)
                self.queries[output.name] = (
                    writer.option("checkpointLocation", location).trigger(processingTime=self.trigger).start()
                )
        return self.queries

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Settings that a query takes over when it starts."""
        conf = self.spark.conf
        settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        previous = {name: conf.get(name, None) for name in settings}
        for name, value in settings.items():
            conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous.items():
                conf.unset(name) if value is None else conf.set(name, value)

    def _last_batch(self, name: str) -> int:
        progress = self.queries[name].lastProgress
        return progress["batchId"] if progress else -1

    def _await_batches(self, name: str, after_batch: int) -> None:
        """Wait until micro-batch ``after_batch`` + 2 of ``name`` has completed.

        Batch ``after_batch + 1`` may have started before the input was
        released; the one after it cannot have, so it has read that input.
        """
        query = self.queries[name]
        while query.isActive:
            if self._last_batch(name) >= after_batch + 2:
                return
            time.sleep(0.2)
        raise query.exception() or RuntimeError(f"{name} was stopped before it had read its input")

    def drain(self) -> None:
        """Wait until every query has processed all input released so far.

        Queries are drained in start order, so a decoder stage finishes
        before the queries reading its table. Queries with timers run a
        micro-batch at every trigger and never go idle; for them this waits
        for a micro-batch that started after everything upstream was done.
        """
        for name, query in self.queries.items():
            if self.outputs[name].timers:
                self._await_batches(name, self._last_batch(name))
            else:
                query.processAllAvailable()

    def feed(self, replay: TopicReplay | StoredTopic, slices: list[int], after_each: Callable[[int], None] | None = None) -> None:
        """Release slices one at a time; each becomes its own micro-batch."""
        for i in slices:
            if replay.release(i):
                self.drain()
            if after_each:
                after_each(i)

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()
        self.queries = {}

    def kill(self) -> None:
        """Stop all queries at the same moment, in the middle of a micro-batch if one is running."""
        with ThreadPoolExecutor(max(1, len(self.queries))) as pool:
            list(pool.map(StreamingQuery.stop, self.queries.values()))
        self.queries = {}

    def kill_midway(self, name: str) -> None:
        """Kill the run as soon as query ``name`` works on new input."""
        query = self.queries[name]
        while query.isActive and not (query.status["isTriggerActive"] and query.status["isDataAvailable"]):
            time.sleep(0.01)
        self.kill()

    def commits(self, name: str) -> list[int]:
        """Numbers of the micro-batches that query ``name`` has finished."""
        return [int(n) for n in fs.list_names(self.spark, f"{self.checkpoint(name)}/commits") if n.isdigit()]

    def open_counts(self, name: str = "counts") -> DataFrame:
        """The per-URL windows still open in a counts query's saved progress.

        The state of the last committed micro-batch is read with Spark's state
        data source (key: url and window; value: the count).
        """
        state = self.spark.read.format("statestore").load(self.checkpoint(name))
        count = state.schema["value"].dataType.names[0]
        return state.select("key.url", "key.window.*", F.col(f"value.`{count}`").alias("count")).withColumnsRenamed(
            {"start": "window_start", "end": "window_end"}
        )

    def last_read(self, name: str) -> int:
        """Number of the last list of input files that query ``name`` has finished, -1 if none."""
        done = self.commits(name)
        if not done:
            return -1
        # A few lines: a version, settings, and the offset of every source.
        offset = F.get_json_object("value", "$.logOffset").cast("int")
        saved = self.spark.read.text(f"{self.checkpoint(name)}/offsets/{max(done)}").select(offset.alias("n")).where("n is not null").head()
        return saved["n"] if saved else -1

    def read_files(self, name: str, before: int = 0) -> DataFrame:
        """(file) of all input files that query ``name`` has finished, from its saved progress, as :func:`folder_and_file`.

        The newest ``before`` lists of files are left out.
        """
        log = self.spark.read.schema("value string").text(f"{self.checkpoint(name)}/sources/0")
        entry = F.from_json("value", "path string, batchId long")
        files = log.select(entry.alias("entry")).where(F.col("entry.batchId") <= self.last_read(name) - before)
        return files.select(folder_and_file("entry.path").alias("file")).distinct()

    def finished_segments(self, name: str, segments: list[str]) -> list[str]:
        """Those of ``segments`` of table ``name`` that all its readers have finished.

        A query that starts again looks at the files of its last micro-batch
        once more, so these don't count as finished.
        """
        readers = self.readers.get(name, [])
        left = segments if readers else []
        for reader in readers:
            if self.last_read(reader) < 1:
                return []
            folder = F.substring_index("file", "/", 1)
            rows = self.read_files(reader, before=1).select(folder.alias("folder")).where(F.col("folder").isin(left)).distinct()
            left = [row["folder"] for row in rows.collect()]
        return left

    def flush_open_counts(self, name: str = "counts", attempt: str = "out") -> None:
        """Store the per-URL windows still open in a counts query's state as a final batch.

        Only valid once the input has ended for good: processing time then
        passes every open window, so their counts are final. They are encoded
        like the query's own output.
        """
        done = self.commits(name)
        if done:
            rows = encode_counts(self.open_counts(name)).select(*self.outputs[name].schema.names)
            self.sink(name, attempt)(rows, max(done) + 1)

    def read(self, name: str, attempt: str = "out") -> DataFrame:
        """Everything output ``name`` stored, without the batch id."""
        output = self.outputs[name]
        if output.kind == "table":
            return self.spark.read.schema(output.schema).parquet(self.table_files(name))
        sink = BatchTableSink(f"{self.folder}/{attempt}/{name}")
        return sink.read(self.spark, output.schema).select(*output.schema.names)


def start_click_job(
    run: StreamRun,
    records: DataFrame,
    multiplicity: DataFrame,
    params: JobParams = DEFAULTS,
    attempt: str = "out",
    flush_on_idle: bool = False,
    read_log: DataFrame | None = None,
) -> StreamRun:
    """Start the whole click job on a record stream: one entry point, all outputs.

    ``records`` is a stream with the message-record schema (a Kafka topic or
    a replay), read once by the decoder query; the ``counts``, ``total``,
    ``console`` and ``quarantine`` queries then stream from the decoded
    table, each with its own checkpoint under ``run``'s folder. The decoder
    stamps the wall clock, or the times in ``read_log`` when an earlier run is
    replayed.
    ``multiplicity`` is the lookup list as (url, listed), held fixed for the
    run. Starting again on the same folder resumes every query after its
    last committed micro-batch. ``flush_on_idle`` closes processing-time
    windows by timers, for a live topic that may go quiet.
    """
    run.start([decoder_output(records, read_log=read_log)], attempt=attempt)
    decoded = run.table_stream("decoded", DECODED_SCHEMA)
    outputs = click_job_outputs(decoded, multiplicity, params, flush_on_idle)
    run.readers["decoded"] = [output.name for output in outputs]
    run.start(outputs, attempt=attempt)
    return run
