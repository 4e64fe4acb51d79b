"""noteledger: daily clinical-note status reporting on Apache Spark.

The package turns a clinical documentation store (visits, notes, the note
change log, providers, accounts, signature groups and note observations) into
a daily extract of every eligible note that changed on a given day: its last
status, author, attending signer, resident involvement, attestation, service
and division.  Around that extract it offers roster, history, data-quality,
approximate-statistics and streaming jobs over the same tables.

Layout:

* ``sources``   - table schemas, readers and idempotent writers.
* ``functions`` - column expressions (text folding, status labels, run clock).
* ``operators`` - generic DataFrame operators (filters, lookups, latest rows).
* ``plans``     - the clinical pipelines and reports built from them.
* ``streaming`` - Structured Streaming jobs over the change log.
* ``jobs``      - one entry point per report, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
