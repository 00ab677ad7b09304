"""Job parameters and session preparation.

The defaults are the values the click job has always run with: 5-second
processing-time windows for per-URL counts, 10-second windows sliding by
5 seconds for totals, 60-second windows for the listed-URL report, a
20-second bound on event-time disorder and progress saved every 2 seconds.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Topic names of the click job.
CLICKS_TOPIC = "clicks"
COUNTS_TOPIC = "counts"
TOTAL_TOPIC = "total"

# Header attached by the click publisher to every record.
PUBLISH_HEADER_KEY = "header_key"
PUBLISH_HEADER_VALUE = "header_value"


@dataclass(frozen=True)
class JobParams:
    """Window sizes, watermark delay and trigger cadence of the click job."""

    count_window: str = "5 seconds"
    total_window: str = "10 seconds"
    total_slide: str = "5 seconds"
    minute_window: str = "60 seconds"
    watermark_delay: str = "20 seconds"
    trigger_interval: str = "2 seconds"


DEFAULTS = JobParams()

# Largest lookup list that is shipped whole to every task: distinct URLs and
# bytes of URL text. Beyond either bound the jobs use a plan without broadcast.
BROADCAST_LOOKUP_MAX_ROWS = 1_000_000
BROADCAST_LOOKUP_MAX_BYTES = 64 * 1024 * 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Set what decoding needs on the session.

    Click payloads may repeat a field name; the job keeps the last
    occurrence, which Spark's JSON-to-variant parser only does when
    duplicate keys are allowed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged replays and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When neither is set, a local session gets a fresh local
    folder, registered as the context's checkpoint directory, which later
    calls then find; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clicklens-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
