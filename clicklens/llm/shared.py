"""Intermediate tables in the cluster's shared folder, and blocks of documents."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clicklens.settings import run_dir

# Text handed to a Python worker at once; a longer single text travels alone.
BATCH_BYTES = 8 * 1024 * 1024


def give_back() -> None:
    """Return freed memory to the system. A worker that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Only glibc has it, and needs it.
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on the batches of a task, giving back its memory at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back()

    return run


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Cuts the lineage, so that a lost executor costs only the tasks it ran,
    and fixes rows whose order or numbering a re-run could change.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(df: DataFrame, size: int = BATCH_BYTES) -> DataFrame:
    """Bound the bytes, not only the rows, of the batches sent to Python workers."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
    return df


def document_blocks(docs: DataFrame, name: str, size: int = BATCH_BYTES) -> DataFrame:
    """Pack the rows of ``docs`` into numbered, compressed blocks of about ``size`` bytes.

    Returns (block, documents). A block is what one worker call handles, and
    the key under which results of a later shuffle come back to its documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            if batch.num_rows:
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=1))
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([first + number], pa.int64()),
                        "documents": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    }
                )

    return store(bound_batches(docs, size).mapInArrow(frugal(pack), "block long, documents binary"), name)


def open_block(documents: bytes) -> pa.Table:
    """The rows packed into one block."""
    return pa.ipc.open_stream(documents).read_all()


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Each block of a stream of block rows, opened one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch["block"][i].as_py(), open_block(batch["documents"][i].as_py())
            give_back()
