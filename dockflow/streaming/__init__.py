"""Structured Streaming versions of the incremental jobs.

Sources are folders of Parquet files read with a declared schema
(``pathGlobFilter`` picks the table's files). Progress and operator state live
in a checkpoint folder under the shared checkpoint location, so a stopped
query resumes where it left off. Aggregates publish their complete result with
an idempotent table swap per micro-batch; row-level outputs use the file sink,
whose commit log writes each micro-batch exactly once.
"""
