"""dockflow: warehouse ETL for bike-share trip snapshots and subscription documents.

Every job is a composition of DataFrame transformations that Catalyst plans and
Tungsten executes; Python only builds plans. The package is organised as

- ``sources``    reading tables and documents, writing catalog tables safely
- ``functions``  column expressions (time parsing, fingerprints, list rendering)
- ``operators``  reusable DataFrame -> DataFrame operators
- ``plans``      the batch jobs, each a function of ``(spark, tables_dir)``
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
