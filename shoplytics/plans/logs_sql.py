"""SQL (DuckDB dialect) for the shared inputs of the log jobs.

``startups`` and ``events`` are the valid logs of the two topics: the value is
a JSON object with a non-empty string ``mid`` and an integer ``ts``.  They are
CTE bodies used by the per-job SQL in the plan modules.
"""

_LOG_VALID = (
    "json_valid(value) AND json_type(value) = 'OBJECT' "
    "AND json_type(value, '$.mid') = 'VARCHAR' AND json_extract_string(value, '$.mid') <> '' "
    "AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) IS NOT NULL"
)


def _log_select(fields: tuple[str, ...], topic: str) -> str:
    cols = ", ".join(f"json_extract_string(value, '$.{f}') AS {f}" for f in fields)
    return (
        f"SELECT partition, \"offset\", msg_time, value, json_extract_string(value, '$.mid') AS mid, "
        f"CAST(json_extract(value, '$.ts') AS BIGINT) AS ts, {cols} FROM {topic} WHERE {_LOG_VALID}"
    )


def _dated(inner: str, date_name: str) -> str:
    return (
        f"SELECT *, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS {date_name}, "
        "lpad(CAST(CAST(floor((((ts % 86400000) + 86400000) % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') "
        f"AS log_hour FROM ({inner})"
    )


STARTUPS_CTE = "startups AS (" + _dated(
    _log_select(("uid", "appid", "area", "os", "ch", "vs", "type"), "startup_topic"), "log_date"
) + ")"

EVENTS_CTE = "events AS (" + _dated(
    _log_select(("uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid", "itemid"), "event_topic"),
    "event_date",
) + ")"

# Distinct event values (equal values count once).
DISTINCT_EVENTS_CTE = "devents AS (SELECT DISTINCT * EXCLUDE (partition, \"offset\", msg_time) FROM events)"

# One row per (log_date, mid): the earliest start-up, ties by (partition, offset).
DAU_CTE = (
    "dau AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid "
    "ORDER BY ts, partition, \"offset\") AS rn FROM startups) WHERE rn = 1)"
)
