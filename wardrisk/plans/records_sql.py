"""DuckDB SQL for the table audit and the event manifest."""

from wardrisk.operators.source_audit import (
    PARENT_TABLE_BY_KEY,
    REQUIRED_COLUMNS,
    FOREIGN_KEYS,
)
from wardrisk.plans.study_sql import COHORT_SQL, window_predicate
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.studies.definition import TimeWindow


def _table_audit_sql(name: str) -> str:
    value_col = EVENT_TABLES[name].value if name in EVENT_TABLES else None
    table_sql = (
        f"(SELECT * REPLACE (if(isnan({value_col}), NULL, {value_col}) AS {value_col}) FROM {name})"
        if value_col
        else name
    )
    unmatched_predicate = " OR ".join(
        f"{key} NOT IN (SELECT {key} FROM {PARENT_TABLE_BY_KEY[key]})"
        for key in FOREIGN_KEYS[name]
    )
    incomplete_predicate = " OR ".join(
        f"{column} IS NULL" for column in REQUIRED_COLUMNS[name]
    )
    return f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table_sql})) AS n_repeats,
           count(*) FILTER ({unmatched_predicate or "false"}) AS n_unmatched, count(*) FILTER ({incomplete_predicate}) AS n_incomplete
    FROM {table_sql}"""


def _event_manifest_sql(source: str, window: TimeWindow) -> str:
    event_table = EVENT_TABLES[source]
    return f"""
    SELECT s.stay_id, '{source}' AS source, count(*) AS n_rows,
           count(*) FILTER (NOT isnan(e.{event_table.value})) AS n_values,
           count(DISTINCT e.itemid) AS n_items, min(e.charttime) AS first_time, max(e.charttime) AS last_time
    FROM ({COHORT_SQL}) s JOIN {source} e ON e.{event_table.owner} = s.{event_table.owner} AND {window_predicate(window)}
    GROUP BY s.stay_id"""


TABLE_AUDIT_SQL = " UNION ALL ".join(map(_table_audit_sql, FOREIGN_KEYS))

EVENT_MANIFEST_SQL = f"""
{_event_manifest_sql("labevents", TimeWindow(-168, 168))}
UNION ALL {_event_manifest_sql("chartevents", TimeWindow(0, 24))}
UNION ALL {_event_manifest_sql("outputevents", TimeWindow(0, 24))}
"""
