"""What cleaning and the reports should give, as DuckDB SQL. The tests compare the two."""

from meterlake.functions import expected_sql as rule

CLEAN_CUSTOMERS = f"""
SELECT cliente_id,
    {rule.title_case(rule.strip_accents("nombre"))} AS nombre,
    {rule.title_case(rule.strip_accents("tipo_cliente"))} AS tipo_cliente,
    email, {rule.strip_country_code("telefono")} AS telefono, fecha_entrega
FROM clientes_ext AS raw
WHERE cliente_id IS NOT NULL AND raw.nombre <> '' AND raw.tipo_cliente <> ''
    AND {rule.is_valid_email("email")} AND length({rule.strip_country_code("raw.telefono")}) = 10
"""

CLEAN_SUPPLIERS = f"""
SELECT proveedor_id,
    {rule.title_case(rule.strip_accents("nombre"))} AS nombre,
    {rule.title_case(rule.strip_accents("region"))} AS region,
    fecha_entrega
FROM proveedores_ext AS raw
WHERE proveedor_id IS NOT NULL AND raw.nombre <> '' AND raw.region <> ''
"""


def clean_transactions_sql(source: str, *carried: str) -> str:
    """The cleaned rows of a raw table, and after them some further expressions."""
    return f"""
    SELECT transaccion_id, cliente_id, proveedor_id,
        {rule.parse_iso_date("fecha")} AS fecha,
        CAST(coalesce({rule.number("valor")}, 0) AS FLOAT) AS valor,
        CAST(coalesce({rule.number("consumo_kwh")}, 0) AS FLOAT) AS consumo_kwh,
        {rule.strip_accents("nullif(comentarios, '')")} AS comentarios,
        {", ".join(carried)}
    FROM {source}
    """


CLEAN_TRANSACTIONS = clean_transactions_sql("transacciones_ext", "fecha_entrega")

TRANSACTION_VALUE_COLUMNS = (
    "cliente_id, proveedor_id, fecha, valor, consumo_kwh, comentarios"
)
CUSTOMER_VALUE_COLUMNS = "nombre, tipo_cliente, email, telefono"


def deduplicate_by_max_sql(table: str, key: str, order: str) -> str:
    """The row of each non-null key that is greatest by the comma-separated ``order`` columns."""
    descending = ", ".join(f"{column} DESC NULLS LAST" for column in order.split(", "))
    return f"""(
    SELECT * FROM {table} WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending}) = 1
    )"""


def latest_customers_sql(order: str = CUSTOMER_VALUE_COLUMNS) -> str:
    return deduplicate_by_max_sql(
        "co_clientes", "cliente_id", f"fecha_ejecucion, {order}"
    )


def latest_suppliers_sql(order: str = "nombre, region") -> str:
    return deduplicate_by_max_sql(
        "co_proveedores", "proveedor_id", f"fecha_ejecucion, {order}"
    )


LATEST_TRANSACTIONS = deduplicate_by_max_sql(
    "co_transacciones",
    "transaccion_id",
    f"fecha_ejecucion, {TRANSACTION_VALUE_COLUMNS}",
)


def report_sql(transactions: str, customers: str, suppliers: str) -> str:
    return f"""
SELECT sale.transaccion_id, buyer.nombre AS nombre_cliente, seller.nombre AS nombre_proveedor,
    sale.fecha, sale.valor, sale.consumo_kwh
FROM {transactions} AS sale
JOIN {customers} AS buyer USING (cliente_id)
LEFT JOIN {suppliers} AS seller USING (proveedor_id)
"""


TRANSACTION_REPORT = report_sql("co_transacciones", "co_clientes", "co_proveedores")

ORDERED_REPORT = f"""{TRANSACTION_REPORT}
ORDER BY fecha DESC NULLS LAST, transaccion_id, nombre_cliente, nombre_proveedor, valor, consumo_kwh
"""

LATEST_REPORT_ROWS = f"{ORDERED_REPORT} LIMIT 100"

CURRENT_REPORT = report_sql(
    LATEST_TRANSACTIONS, latest_customers_sql(), latest_suppliers_sql()
)

TRANSACTIONS_WITH_CUSTOMERS = """
SELECT transaccion_id, cliente_id, nombre AS nombre_cliente
FROM co_transacciones JOIN co_clientes USING (cliente_id)
"""

TRANSACTIONS_WITH_SUPPLIERS = """
SELECT transaccion_id, proveedor_id, nombre AS nombre_proveedor
FROM co_transacciones LEFT JOIN co_proveedores USING (proveedor_id)
"""

REPORT_AS_OF_RUN = """
WITH buyers AS (
    SELECT * FROM co_clientes
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id, fecha_ejecucion ORDER BY nombre DESC, tipo_cliente DESC) = 1
), sellers AS (
    SELECT * FROM co_proveedores
    QUALIFY row_number() OVER (
        PARTITION BY proveedor_id, fecha_ejecucion ORDER BY nombre DESC, region DESC) = 1
)
SELECT t.transaccion_id, t.fecha_ejecucion, b.nombre AS nombre_cliente, b.tipo_cliente,
    s.nombre AS nombre_proveedor, s.region, t.fecha, t.valor, t.consumo_kwh
FROM co_transacciones AS t
ASOF JOIN buyers AS b ON t.cliente_id = b.cliente_id AND t.fecha_ejecucion >= b.fecha_ejecucion
ASOF LEFT JOIN sellers AS s
    ON t.proveedor_id = s.proveedor_id AND t.fecha_ejecucion >= s.fecha_ejecucion
"""

CUSTOMER_CHANGES = f"""
WITH cleaned AS ({CLEAN_CUSTOMERS}), compared AS (
    SELECT cliente_id, known.nombre IS NULL AS is_new, concat_ws(',',
        CASE WHEN sent.nombre <> known.nombre THEN 'nombre' END,
        CASE WHEN sent.tipo_cliente <> known.tipo_cliente THEN 'tipo_cliente' END,
        CASE WHEN sent.email <> known.email THEN 'email' END,
        CASE WHEN sent.telefono <> known.telefono THEN 'telefono' END) AS changed_columns
    FROM {deduplicate_by_max_sql("cleaned", "cliente_id", f"fecha_entrega, {CUSTOMER_VALUE_COLUMNS}")} AS sent
    LEFT JOIN {latest_customers_sql()} AS known USING (cliente_id)
)
SELECT cliente_id,
    CASE WHEN is_new THEN 'new' WHEN changed_columns = '' THEN 'unchanged' ELSE 'changed' END
        AS status,
    changed_columns
FROM compared
"""
