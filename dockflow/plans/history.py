"""Trip change history between the older and the newer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.changes import change_history
from dockflow.session import checkpoint_root, scratch_database
from dockflow.sources.tables import trips, trips_new, write_table

# Old/new pairs with equal trip_id and differing tracked tuples, with fingerprints.
TRIP_CHANGE_HISTORY_SQL = """
SELECT o.trip_id, n.start_date AS start_date_new, n.duration AS duration_new,
       n.start_station AS start_station_new, CAST(current_date AS VARCHAR) AS record_date, '1' AS flag,
       md5(json_object('trip_id', o.trip_id, 'start_date', o.start_date, 'duration', o.duration,
                       'start_station', o.start_station)::VARCHAR) AS hash_key,
       md5(json_object('trip_id', n.trip_id, 'start_date', n.start_date, 'duration', n.duration,
                       'start_station', n.start_station)::VARCHAR) AS hash_key_new
FROM trip_data o JOIN trip_data_new n ON o.trip_id = n.trip_id
WHERE o.start_date IS DISTINCT FROM n.start_date OR o.duration IS DISTINCT FROM n.duration
   OR o.start_station IS DISTINCT FROM n.start_station
"""

TRIP_CHANGE_HISTORY_FIRST_KEYS_SQL = TRIP_CHANGE_HISTORY_SQL.replace(
    "FROM trip_data o JOIN trip_data_new n",
    "FROM (SELECT * FROM trip_data ORDER BY trip_id LIMIT 25) o "
    "JOIN (SELECT * FROM trip_data_new ORDER BY trip_id LIMIT 25) n",
)


def trip_change_history(spark: SparkSession, tables_dir: str, as_of=None, database: str | None = None, table: str = "trip_history") -> DataFrame:
    """Replace the history table with this run's changed trips (staging swap)."""
    database = database or scratch_database(spark, "history")
    rows = change_history(trips(spark, tables_dir), trips_new(spark, tables_dir), as_of)
    return write_table(rows, f"{database}.{table}", mode="refresh")


def trip_change_history_append(spark: SparkSession, tables_dir: str, as_of=None, database: str | None = None, table: str = "trip_history") -> DataFrame:
    """Append this run's changed trips to the history table; return the appended rows."""
    database = database or scratch_database(spark, "history")
    checkpoint_root(spark)
    rows = change_history(trips(spark, tables_dir), trips_new(spark, tables_dir), as_of).checkpoint()
    write_table(rows, f"{database}.{table}", mode="append")
    return rows


def trip_change_history_first_keys(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 25) -> DataFrame:
    """Change history over the first ``limit`` rows of each snapshot in trip_id order."""
    return change_history(trips(spark, tables_dir), trips_new(spark, tables_dir), as_of, limit=limit)
