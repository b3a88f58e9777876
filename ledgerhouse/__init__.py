"""ledgerhouse: payment-ledger warehousing on Spark.

Messy monthly payment files go in; a cleaned ledger, a star schema
(date, supplier, expense type and expense area dimensions plus a payment
fact) and the spend reports built on it come out.  Every step is a
DataFrame transformation made of Spark built-ins, so Catalyst plans it and
the work spreads over the cluster.

Layout:

* ``functions`` - column expressions: match keys, date and amount parsing,
  masking, XML repair.
* ``sources``   - reading the landed tables and monthly CSV files, writing
  tables, JSON and CSV exports.
* ``operators`` - DataFrame-to-DataFrame building blocks: cleaning,
  denylists, star schema, ranking, sketches, graph clustering, sampling.
* ``plans``     - the jobs a data team runs, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and alerting jobs.
"""

__version__ = "0.1.0"
