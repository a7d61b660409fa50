"""Table scans and catalog sinks.

Inputs are Parquet tables in one folder (``<tables_dir>/<name>.parquet``) or
catalog tables. Sinks write catalog tables in four modes:

- ``create``    fail, changing nothing, if the table exists
- ``refresh``   write a staging table, then swap it in; the previous table
                survives any failure of the write
- ``overwrite`` replace data and schema; done with the same staging swap, so a
                failed write never loses the old table
- ``append``    add rows, creating the table if absent (a rerun appends again)
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import unique_suffix

TRIP_COLUMNS = (
    "trip_id",
    "duration",
    "start_date",
    "start_station",
    "start_terminal",
    "end_date",
    "end_station",
    "end_terminal",
    "bike_number",
    "subscriber_type",
    "zip_code",
)

# Declared schemas of the input tables, used by the streaming readers.
TRIP_SCHEMA = (
    "trip_id bigint, duration bigint, start_date string, start_station string, "
    "start_terminal bigint, end_date string, end_station string, end_terminal bigint, "
    "bike_number bigint, subscriber_type string, zip_code string"
)
STATION_SCHEMA = (
    "station_id bigint, name string, lat double, long double, dockcount bigint, "
    "landmark string, installation string"
)
DOCUMENT_SCHEMA = "document_id string, document string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table of a source.

    ``source`` is either a folder holding ``<name>.parquet`` tables, or
    ``"catalog:"`` / ``"catalog:<database>"`` to read catalog tables, by bare
    name in the current database or qualified by the given one.
    """
    if source.startswith(CATALOG_PREFIX):
        database = source[len(CATALOG_PREFIX):]
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(table_path(source, name))


def plain_names(df: DataFrame) -> DataFrame:
    """Columns such as ``start station`` or ``Bike #`` as ``start_station`` and ``bike_number``."""
    names = [re.sub(r"\s+", "_", c.strip().lower().replace("#", "number")) for c in df.columns]
    return df if names == df.columns else df.toDF(*names)


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older trip snapshot."""
    return plain_names(read_table(spark, tables_dir, "trip_data"))


def trips_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newer trip snapshot."""
    return plain_names(read_table(spark, tables_dir, "trip_data_new"))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_info")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_documents")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _rename(spark: SparkSession, name: str, to: str) -> None:
    """Rename a table. Some catalogs leave its partitions at their old place, so these are found anew."""
    spark.sql(f"ALTER TABLE {name} RENAME TO {to}")
    if any(c.isPartition for c in spark.catalog.listColumns(to)):
        spark.sql(f"MSCK REPAIR TABLE {to} SYNC PARTITIONS")


def _swap_in(spark: SparkSession, staging: str, name: str) -> None:
    """Replace ``name`` by the already written ``staging`` table.

    The old table is renamed aside first and dropped only after the new one
    holds its name; if the second rename fails, the old table is put back.
    """
    if not table_exists(spark, name):
        _rename(spark, staging, name)
        return
    previous = f"{name}__previous_{unique_suffix()}"
    _rename(spark, name, previous)
    try:
        _rename(spark, staging, name)
    except Exception:
        _rename(spark, previous, name)
        raise
    spark.sql(f"DROP TABLE {previous}")


def _restore_previous(spark: SparkSession, name: str) -> None:
    """Put back the old table if a run ended between the two renames of a swap."""
    if table_exists(spark, name):
        return
    database, _, short = name.rpartition(".")
    pattern = f"{short}__previous_*"
    left = [t.name for t in spark.catalog.listTables(database or None, pattern)]
    if len(left) == 1:
        _rename(spark, f"{database + '.' if database else ''}{left[0]}", name)


def write_table(df: DataFrame, name: str, mode: str = "create", partition_by: Sequence[str] | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``name`` and return the table read back."""
    spark = df.sparkSession
    if mode == "create":
        df.write.mode("errorifexists").saveAsTable(name, partitionBy=partition_by)
    elif mode in ("refresh", "overwrite"):
        _restore_previous(spark, name)
        staging = f"{name}__staging_{unique_suffix()}"
        try:
            df.write.mode("errorifexists").saveAsTable(staging, partitionBy=partition_by)
        except Exception:
            if table_exists(spark, staging):
                spark.sql(f"DROP TABLE {staging}")
            raise
        _swap_in(spark, staging, name)
    elif mode == "append":
        df.write.mode("append").saveAsTable(name, partitionBy=partition_by)
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    # Drop any file listing cached for the name before the write or swap.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a catalog table hashed into ``buckets`` files by ``key``
    and sorted by it within each bucket.

    Two tables bucketed the same way on their join key are joined without
    shuffling either side, which is what repeated snapshot comparisons on
    trip_id want. Written with the staging swap, so a failed write keeps the
    previous table.
    """
    spark = df.sparkSession
    staging = f"{name}__staging_{unique_suffix()}"
    try:
        df.write.bucketBy(buckets, key).sortBy(key).mode("errorifexists").saveAsTable(staging)
    except Exception:
        if table_exists(spark, staging):
            spark.sql(f"DROP TABLE {staging}")
        raise
    _swap_in(spark, staging, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def run_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames, written as ``{name}`` in the query.

    The session's own temporary views are left as they are.
    """
    return spark.sql(query, **frames)
