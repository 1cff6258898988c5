"""changelens: change-data-capture analytics on Spark.

Turns database change logs (one row per message-bus record, JSON key and
value) into typed current-state tables, and computes report datasets on
those tables, in batch or with Structured Streaming.

Subpackages:

* ``sources``   - reading change logs and snapshots, writing sinks.
* ``functions`` - Column expressions: epoch conversion, text matching,
  labels, profile normalisation.
* ``operators`` - DataFrame operators: latest state per key, lookups,
  profile supersession, top-n / histogram aggregations.
* ``plans``     - table pipelines (``ingest_*``) and reports (``report_*``).
* ``streaming`` - micro-batch jobs built from the same operators.
"""

__version__ = "0.1.0"
