"""Streaming flattening of the subscription document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.flatten import flatten_documents
from dockflow.session import scratch_database, unique_suffix, work_path
from dockflow.sources.documents import select_keys
from dockflow.sources.tables import DOCUMENT_SCHEMA
from dockflow.streaming.runner import append_rows, file_stream, published, run

DOCUMENTS = "user_documents.parquet"


def subscription_flatten_stream(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = DOCUMENTS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flatten subscription documents as export files arrive, appending each row once.

    The flattening is stateless, so each micro-batch is selected, parsed and
    rendered independently and committed once by the file sink.
    """
    database = database or scratch_database(spark, "documents_stream")
    checkpoint = checkpoint or work_path(spark, "streams/documents")
    table = f"{database}.subscriptions_flat"
    stream = file_stream(spark, tables_dir, DOCUMENT_SCHEMA, pattern, max_files_per_trigger)
    flat = flatten_documents(select_keys(stream))
    run(append_rows(flat, table, checkpoint, f"flatten_{unique_suffix()}"))
    return published(spark, table)
