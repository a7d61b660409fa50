"""Starting streams and publishing their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.sources.tables import write_table


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, in any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return bool(found) and len(found) == 1 and found[0].isDirectory()


def file_stream(spark: SparkSession, folder: str, schema: str, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``pattern`` as they arrive.

    A table stored as a folder of part files, named by ``pattern``, is streamed part by part.
    """
    reader = spark.readStream.schema(schema)
    if is_folder(spark, f"{folder.rstrip('/')}/{pattern}"):
        folder = f"{folder.rstrip('/')}/{pattern}"
    else:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def publish_complete(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that swaps in a complete aggregate result.

    Replaying a micro-batch writes the same complete result again, so the
    published table is exactly the state after the last committed batch.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table, mode="refresh")

    return handler


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def published(spark: SparkSession, table: str) -> DataFrame:
    """The table a stream writes, read in the caller's session.

    Micro-batches write through the stream's own session, so the caller's
    cached file listing for the table is refreshed first.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def complete_aggregate(result: DataFrame, table: str, checkpoint: str, name: str, once: bool = True) -> StreamingQuery:
    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.foreachBatch(publish_complete(table))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def update_aggregate(result: DataFrame, folder: str, checkpoint: str, name: str, once: bool = True) -> StreamingQuery:
    """Write the groups that each micro-batch changed to a subfolder named by its number.

    A replayed micro-batch overwrites its own subfolder.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName(name).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def latest_updates(spark: SparkSession, folder: str, keys: list[str], columns: str) -> DataFrame:
    """The last state of every group that ``update_aggregate`` wrote; ``columns`` is the DDL of its values."""
    types = ", ".join(f"{k} bigint" for k in keys)
    updates = spark.read.schema(f"{types}, {columns}, batch bigint").parquet(folder)
    values = [c for c in updates.columns if c not in (*keys, "batch")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*")


def append_rows(result: DataFrame, table: str, checkpoint: str, name: str, once: bool = True) -> StreamingQuery:
    """Append rows to a Parquet table through the exactly-once file sink."""
    writer = result.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.toTable(table)
