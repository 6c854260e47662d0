"""rillflow: event-stream analytics on Spark DataFrames and Structured Streaming.

The library turns raw Kafka topic dumps, database change feeds and socket line
captures into typed tables, and runs the stream jobs built on them (hourly
ingest with partition commit, retracting joins, expiring-state enrichment,
keyed event-time windows and accumulating two-stream matches) as plain
``DataFrame -> DataFrame`` functions. Order-dependent operators are written as
window scans that split hot keys into ranges, so no key is ever processed by a
single task.
"""

__version__ = "0.1.0"
