"""SQL (DuckDB dialect) for the shared inputs of the order jobs.

``ins_rows`` are the order insert rows of the change feed (copies of an entry
counted once), ``orders`` the valid orders with the largest ``seq`` per id and
``lines`` the order lines (one per line id) joined to their valid order.
"""

from shoplytics.sources.cdc import ORDER_COLUMNS


def _image(image: str, name: str) -> str:
    return f"(list_filter({image}, lambda x: x.name = '{name}')[-1]).value"


def _row_cte(name: str, where: str) -> str:
    return (
        f"{name} AS (SELECT seq, exec_time, op, idx - 1 AS row_index, rows[idx] AS r FROM ("
        f"SELECT *, generate_subscripts(rows, 1) AS idx FROM (SELECT DISTINCT ON (seq) * FROM order_changes "
        f"WHERE entry_type = 'ROWDATA' AND db = 'shopdb' AND tbl = 'order_info' {where})))"
    )


_ORDER_COLS = ", ".join(f"{_image('r.after', c)} AS {c}" for c in ORDER_COLUMNS)

INS_ROWS_CTE = (
    _row_cte("ins_raw", "AND op = 'INSERT'")
    + f", ins_rows AS (SELECT seq, exec_time, row_index, {_ORDER_COLS} FROM ins_raw)"
)

_VALID = (
    "id IS NOT NULL AND id <> '' AND create_time IS NOT NULL "
    "AND regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)

_ORDER_OUT = ", ".join(c for c in ORDER_COLUMNS if c != "total_amount")

ORDERS_CTE = (
    INS_ROWS_CTE
    + ", orders AS (SELECT seq, row_index, "
    + _ORDER_OUT
    + ", TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS total_amount, "
    "CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour "
    "FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn "
    f"FROM ins_rows WHERE {_VALID}) WHERE rn = 1)"
)

ALL_ROWS_CTE = _row_cte("chg_rows", "")

LINES_CTE = (
    "lines AS (SELECT l.*, o.create_date AS dt, o.user_id, o.province_id FROM "
    "(SELECT DISTINCT ON (id) * FROM order_details) l JOIN orders o ON o.id = CAST(l.order_id AS VARCHAR))"
)

VALID_ORDER_CONDITION = _VALID
IMAGE = _image
