"""DuckDB SQL for the expected final output of the history streams."""

from annals.plans import histories_sql, runs_sql
from annals.trips_sql import CHANGES_WITH_DELETES, TRIP_COLUMNS, newest

HISTORY_BY_BATCH = runs_sql.HISTORY_BY_BATCH

EVERY_CHANGE = histories_sql.FULL_CHANGE_HISTORY

LATEST_VALUES = f"""
SELECT {TRIP_COLUMNS}, change_id, changed_at AS updated_at
FROM ({newest(CHANGES_WITH_DELETES)}) WHERE op != 'd'"""
