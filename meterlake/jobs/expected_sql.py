"""DuckDB reference queries that the tests compare with the output of the batch jobs."""

from string import ascii_lowercase, ascii_uppercase

from meterlake.functions import expected_sql as rule
from meterlake.jobs.queries import PSEUDONYMIZED_COLUMNS, DEMO_SECRET
from meterlake.plans.expected_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_TRANSACTIONS,
    CUSTOMER_VALUE_COLUMNS,
    LATEST_TRANSACTIONS,
    TRANSACTION_VALUE_COLUMNS,
    deduplicate_by_max_sql,
)

PARTITION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {rule.day_parts("fecha_ejecucion")},
        count(*) AS n_rows, count(DISTINCT {key}) AS n_ids
    FROM {table} GROUP BY fecha_ejecucion
    """
    for table, key in [
        ("co_clientes", "cliente_id"),
        ("co_proveedores", "proveedor_id"),
        ("co_transacciones", "transaccion_id"),
    ]
)

RAW_TRANSACTIONS = "SELECT * FROM transacciones_ext"

PARTITIONED_TRANSACTIONS = (
    f"SELECT *, {rule.day_parts('fecha_ejecucion')} FROM co_transacciones"
)

CURRENT_TRANSACTIONS = f"""
WITH versions AS (
    SELECT transaccion_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (fecha_ejecucion) FROM co_transacciones)
    GROUP BY ALL
)
SELECT *, coalesce(strftime(fecha, '%Y-%m'), 'unknown') AS business_month
FROM {LATEST_TRANSACTIONS} JOIN versions USING (transaccion_id)
"""


def _scd2_periods_sql(table: str, key: str, value_columns: str) -> str:
    return f"""
    WITH runs AS (
        SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key}, fecha_ejecucion ORDER BY [{value_columns}] DESC) = 1
    ), starts AS (
        SELECT * FROM runs
        QUALIFY [{value_columns}] IS DISTINCT FROM lag([{value_columns}]) OVER (PARTITION BY {key} ORDER BY fecha_ejecucion)
    )
    SELECT {key}, CAST(row_number() OVER timeline AS INTEGER) AS version_no, {value_columns},
        fecha_ejecucion AS valid_from, lead(fecha_ejecucion) OVER timeline AS valid_to,
        lead(fecha_ejecucion) OVER timeline IS NULL AS is_current
    FROM starts
    WINDOW timeline AS (PARTITION BY {key} ORDER BY fecha_ejecucion)
    """


CUSTOMER_PERIODS = _scd2_periods_sql(
    "co_clientes", "cliente_id", CUSTOMER_VALUE_COLUMNS
)


def _dimension_sql(periods_sql: str, key: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY valid_from, {key}) AS number,
            if(version_no = 1, DATE '-infinity', valid_from) AS since
        FROM ({periods_sql})
    )"""


FACTS_WITH_DIMENSIONS = f"""
SELECT transaccion_id, coalesce(c.number, 0) AS customer_key, coalesce(p.number, 0) AS supplier_key,
    c.nombre AS nombre_cliente, tipo_cliente, p.nombre AS nombre_proveedor, region, fecha, valor, consumo_kwh
FROM (SELECT *, coalesce(fecha, fecha_ejecucion) AS moment FROM {LATEST_TRANSACTIONS}) AS t
ASOF LEFT JOIN {_dimension_sql(CUSTOMER_PERIODS, "cliente_id")} AS c
    ON t.cliente_id = c.cliente_id AND t.moment >= c.since
ASOF LEFT JOIN {_dimension_sql(_scd2_periods_sql("co_proveedores", "proveedor_id", "nombre, region"), "proveedor_id")} AS p
    ON t.proveedor_id = p.proveedor_id AND t.moment >= p.since
"""


def _token_sql(column: str, value_expr: str = "") -> str:
    padded_key = DEMO_SECRET.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        f"unhex('{bytes(byte ^ pad for byte in padded_key).hex()}')"
        for pad in (0x36, 0x5C)
    )
    return f"sha256({outer_key} || unhex(sha256({inner_key} || encode('{column}:' || {value_expr or column}))))"


_LOWERCASE_EMAIL = f"translate(email, '{ascii_uppercase}', '{ascii_lowercase}')"

PSEUDONYMIZED_TABLES = f"""
SELECT table_name, {", ".join(PSEUDONYMIZED_COLUMNS[:-3])}, {rule.day_parts("fecha_ejecucion")} FROM (
    SELECT 'co_clientes' AS table_name, {_token_sql("cliente_id")} AS customer_token, tipo_cliente,
        {_token_sql("email", _LOWERCASE_EMAIL)} AS email_token, {_token_sql("telefono")} AS phone_token, fecha_ejecucion
    FROM co_clientes
    UNION ALL BY NAME
    SELECT 'co_proveedores' AS table_name, * RENAME (nombre AS nombre_proveedor) FROM co_proveedores
    UNION ALL BY NAME
    SELECT 'co_transacciones' AS table_name, {_token_sql("transaccion_id")} AS transaction_token,
        {_token_sql("cliente_id")} AS customer_token, proveedor_id, fecha, valor, consumo_kwh, fecha_ejecucion
    FROM co_transacciones
)
"""

CUSTOMER_MASTER = f"""
WITH versions AS (
    SELECT cliente_id, {CUSTOMER_VALUE_COLUMNS},
        min(fecha_ejecucion) OVER (PARTITION BY cliente_id) AS first_seen,
        fecha_ejecucion AS updated_on
    FROM (SELECT * FROM co_clientes UNION ALL ({CLEAN_CUSTOMERS}))
)
SELECT * FROM {deduplicate_by_max_sql("versions", "cliente_id", f"updated_on, {CUSTOMER_VALUE_COLUMNS}")}
"""

_SAME_VALUES_CONDITION = " AND ".join(
    f"merged.{name} IS NOT DISTINCT FROM stored.{name}"
    for name in TRANSACTION_VALUE_COLUMNS.split(", ")
)

TRANSACTION_MASTER = f"""
WITH versions AS (
    SELECT * RENAME (fecha_ejecucion AS updated_on) FROM co_transacciones
    UNION ALL ({CLEAN_TRANSACTIONS})
)
SELECT merged.*,
    CASE WHEN stored.transaccion_id IS NULL THEN 'inserted'
        WHEN {_SAME_VALUES_CONDITION} THEN 'kept' ELSE 'updated' END AS outcome
FROM {deduplicate_by_max_sql("versions", "transaccion_id", f"updated_on, {TRANSACTION_VALUE_COLUMNS}")} AS merged
LEFT JOIN {LATEST_TRANSACTIONS} AS stored ON merged.transaccion_id = stored.transaccion_id
"""

REJECTED_CUSTOMERS = f"""
SELECT * FROM (
    SELECT *,
        (cliente_id IS NOT NULL AND nombre <> '' AND tipo_cliente <> '' AND email <> ''
            AND telefono <> '') IS NOT TRUE AS incomplete,
        (email <> '' AND NOT {rule.is_valid_email("email")}) IS TRUE AS bad_email,
        (length(telefono) NOT IN (0, 10, 12)) IS TRUE AS bad_phone
    FROM clientes_ext
)
WHERE incomplete OR bad_email OR bad_phone
"""
