"""ledgerflow: transaction-stream analytics on Apache Spark.

Transactions arrive as JSON messages on a partitioned topic (or as rows of a
producer CSV).  ledgerflow decodes and types them, flags high-value ones, keeps
running per-user statistics, and publishes rankings, recent-activity views,
dashboard tables, audits of the topic and of the streaming queries' offset log,
and CSV exports.  Every transform is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch tables and Structured Streaming.

Layout:

* ``ledgerflow.functions`` - column expressions (JSON decoding, amounts, times,
  money rounding, text lines).
* ``ledgerflow.sources`` - readers for the topic, landed envelopes, the source
  CSV and the persisted state tables.
* ``ledgerflow.operators`` - the analytics, as DataFrame transforms.
* ``ledgerflow.sinks`` - exports, versioned tables and streaming sinks.
* ``ledgerflow.streaming`` - the streaming queries and the monitor.
* ``ledgerflow.plans`` - ready-made jobs that read a folder of tables.
"""

__version__ = "0.1.0"
