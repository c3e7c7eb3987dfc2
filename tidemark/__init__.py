"""tidemark: event-log analytics on Apache Spark.

Batch and Structured Streaming jobs over an online shop's event logs: trending
items and URLs over sliding windows, page views and unique visitors, marketing
channel counts, ad-click capping and province rankings, login-failure alerts,
order payment timeouts and payment/receipt reconciliation.

Layout:

* ``functions``  - column expressions (strict field parsing, bitmap slots, UTC text)
* ``sources``    - readers, parsers and sinks for the raw logs and topics
* ``operators``  - reusable DataFrame -> DataFrame operators (windows, top-n,
                   anchored periods, event sequences, interval joins, reports)
* ``plans``      - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming``  - Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
