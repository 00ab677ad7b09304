"""clicklens: clickstream analytics on Spark.

The library reads web-click records from a message topic (Kafka, or a stored
dump of one), decodes them, and answers three standing questions about them:

* clicks per URL in 5-second windows of processing time (topic ``counts``),
* all clicks in 10-second event-time windows sliding every 5 seconds
  (topic ``total``),
* clicks per minute on the URLs of a lookup list (printed to the console).

Every operator is a ``DataFrame -> DataFrame`` function that works on batch
tables and on Structured Streaming input alike. ``clicklens.plans`` holds the
batch jobs (backfills and next-day reports), ``clicklens.streaming`` the
long-running jobs with watermarks, checkpoints and restarts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
