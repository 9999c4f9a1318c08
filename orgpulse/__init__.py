"""orgpulse: entity-level sentiment analytics for investing-forum posts on Spark.

Posts arrive from a message topic, a CSV archive or landed polls of a live
listing.  orgpulse decodes and deduplicates them, finds the organisations they
name, labels each post's sentiment, weights it by engagement and recency, and
keeps per-organisation totals that feed a ranked Buy / Hold / Sell report, in
batch or with Structured Streaming.

Sub-packages:

* ``functions``  - Column expressions (text, weights, sentiment, wire formats).
* ``operators``  - DataFrame -> DataFrame transforms built from those columns.
* ``sources``    - readers and writers of tables, message topics and files.
* ``plans``      - end-to-end batch jobs taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming jobs over the message topics.
"""

__version__ = "0.1.0"
