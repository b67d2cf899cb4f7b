"""What the data checks should find, as DuckDB SQL. The tests compare the two."""

from meterlake.functions import expected_sql as rule
from meterlake.plans.expected_sql import CLEAN_CUSTOMERS, CLEAN_SUPPLIERS

_TRANSACTION_COLUMNS = (
    "transaccion_id cliente_id proveedor_id fecha valor consumo_kwh comentarios".split()
)

# Defines "headers", and "data" with each data line's fields and its file's header.
SPLIT_LINES = r"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(texto || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"\\]|\\.)*"')
            THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END) AS fields,
        row_number() OVER (PARTITION BY archivo ORDER BY num_linea) = 1 AS is_header
    FROM lineas_csv WHERE trim(texto, ' ') <> ''
), headers AS (
    SELECT archivo, texto AS header, fields AS header_fields,
        list_transform(fields, lambda f: lower(trim(f, ' '))) AS names
    FROM split WHERE is_header
), data AS (
    SELECT * FROM split JOIN headers USING (archivo) WHERE NOT is_header
)"""


def typed_fields_sql(position: str) -> str:
    """The transaction columns, each from the field at ``position``, a template of name and index."""
    fields = {
        name: f"nullif(fields[{position.format(name=name, index=index)}], '')"
        for index, name in enumerate(_TRANSACTION_COLUMNS, start=1)
    }
    return ", ".join(
        f"{rule.parse_integer(field) if name.endswith('_id') else field} AS {name}"
        for name, field in fields.items()
    )


_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"

INFERRED_TYPES = f"""{SPLIT_LINES}, cells AS (
    SELECT archivo, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS v FROM data
), fits AS (
    SELECT archivo, field_no, count(*) AS n_values, CASE
        WHEN bool_and({rule.parse_integer("v")} IS NOT NULL) THEN 'integer'
        WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        WHEN bool_and(regexp_full_match(v, '{_DATE_PATTERN}') AND TRY_CAST(v AS DATE) IS NOT NULL) THEN 'date'
        WHEN bool_and(TRY_CAST(v[:10] AS DATE) IS NOT NULL AND regexp_full_match(v,
            '{_DATE_PATTERN}([ T]{_TIME_PATTERN}:[0-5][0-9]([.][0-9]+)?(Z|[+-]{_TIME_PATTERN})?)?')) THEN 'timestamp'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' END AS inferred_type
    FROM cells WHERE v <> '' GROUP BY archivo, field_no
), columns AS (
    SELECT archivo, generate_subscripts(header_fields, 1) AS field_no, unnest(header_fields) AS name
    FROM headers
)
SELECT archivo, CAST(field_no AS INTEGER) AS field_no, nullif(name, '') AS column_name,
    coalesce(inferred_type, 'string') AS inferred_type, coalesce(n_values, 0) AS n_values
FROM columns LEFT JOIN fits USING (archivo, field_no)
"""

MALFORMED_LINES = f"""{SPLIT_LINES}
SELECT archivo, num_linea, CASE
    WHEN texto = header THEN 'repeated_header'
    WHEN len(fields) < len(names) THEN 'too_few_fields'
    WHEN len(fields) > len(names) THEN 'too_many_fields'
    WHEN len(list_filter(fields, lambda f, i: f <> '' AND {rule.parse_integer("f")} IS NULL
        AND names[i] IN ('transaccion_id', 'cliente_id', 'proveedor_id'))) > 0 THEN 'bad_id'
    END AS reason, texto
FROM data WHERE reason IS NOT NULL
"""

ROWS_BY_HEADER = f"""{SPLIT_LINES}
SELECT archivo, num_linea, {typed_fields_sql("list_position(names, '{name}')")}
FROM data WHERE len(fields) = len(names) AND texto <> header
"""

DUPLICATE_FILES = """
WITH files AS (
    SELECT archivo, count(*) AS n_lines, list(texto ORDER BY num_linea) AS content
    FROM lineas_csv GROUP BY archivo
)
SELECT archivo, n_lines, min(archivo) OVER (PARTITION BY content) AS original,
    original <> archivo AS is_resent
FROM files
"""

MEASURE_PARSE_RESULTS = f"""
SELECT *,
    CASE WHEN (trim(raw_text, ' ') <> '') IS NOT TRUE THEN 'missing'
        WHEN {rule.parse_number_word("raw_text")} IS NOT NULL THEN 'word'
        WHEN {rule.normalize_numeral("raw_text")} IS NOT NULL THEN 'numeral' ELSE 'unreadable' END AS kind,
    CAST({rule.number("raw_text")} AS FLOAT) AS parsed
FROM (
    SELECT transaccion_id, 'valor' AS measure, valor AS raw_text FROM transacciones_ext
    UNION ALL SELECT transaccion_id, 'consumo_kwh', consumo_kwh FROM transacciones_ext
)
"""

DELIVERY_ROW_COUNTS = f"""
SELECT 'transacciones_ext' AS table_name, fecha_entrega,
    count(*) AS n_read, count(*) AS n_written, CAST(0 AS BIGINT) AS n_dropped,
    count(*) FILTER (trim(fecha, ' ') <> '' AND {rule.parse_iso_date("fecha")} IS NULL) AS n_dates_lost,
    count(*) FILTER (trim(valor, ' ') <> '' AND {rule.number("valor")} IS NULL) AS n_valor_lost,
    count(*) FILTER (trim(consumo_kwh, ' ') <> '' AND {rule.number("consumo_kwh")} IS NULL)
        AS n_kwh_lost
FROM transacciones_ext GROUP BY fecha_entrega
""" + "".join(
    f"""
    UNION ALL
    SELECT '{table}', fecha_entrega, n, coalesce(kept, 0), n - coalesce(kept, 0), NULL, NULL, NULL
    FROM (SELECT fecha_entrega, count(*) AS n FROM {table} GROUP BY ALL)
    LEFT JOIN (SELECT fecha_entrega, count(*) AS kept FROM ({cleaned}) GROUP BY ALL)
    USING (fecha_entrega)
    """
    for table, cleaned in [
        ("clientes_ext", CLEAN_CUSTOMERS),
        ("proveedores_ext", CLEAN_SUPPLIERS),
    ]
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count(v) AS n_null, count(*) FILTER (trim(t, ' ') = '') AS n_blank,
        count(DISTINCT v) AS n_distinct,
        CAST(min(length(t)) AS INTEGER) AS min_length, CAST(max(length(t)) AS INTEGER) AS max_length
    FROM (
        SELECT {column} AS v, {"NULL::VARCHAR" if column.endswith("_id") else column} AS t
        FROM {table}
    )
    """
    for table, columns in [
        ("clientes_ext", ["cliente_id", "nombre", "tipo_cliente", "email", "telefono"]),
        ("proveedores_ext", ["proveedor_id", "nombre", "region"]),
        ("transacciones_ext", _TRANSACTION_COLUMNS),
    ]
    for column in columns
)

CONTROL_TOTALS = f"""
WITH amounts AS (
    SELECT fecha_entrega, CASE WHEN abs({rule.number("valor")}) < 1e15
        THEN coalesce({rule.normalize_numeral("valor")}, CAST({rule.parse_number_word("valor")} AS VARCHAR)) END AS digits
    FROM transacciones_ext
)
SELECT fecha_entrega, count(*) AS n_rows, count(digits) AS n_amounts,
    coalesce(sum(CAST(CAST(digits AS DECIMAL(38, 20)) AS DECIMAL(38, 2))), 0) AS exact_total,
    coalesce(sum(CAST(CAST(digits AS DOUBLE) AS FLOAT)), 0) AS float_total
FROM amounts GROUP BY fecha_entrega
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_id, count(*) AS n_rows,
        count(DISTINCT row({values})) AS n_variants, count(DISTINCT fecha_ejecucion) AS n_runs,
        min(fecha_ejecucion) AS first_run, max(fecha_ejecucion) AS last_run
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """
    for table, key, values in [
        ("co_clientes", "cliente_id", "nombre, tipo_cliente, email, telefono"),
        ("co_proveedores", "proveedor_id", "nombre, region"),
        ("co_transacciones", "transaccion_id", ", ".join(_TRANSACTION_COLUMNS[1:])),
    ]
)

RUN_HEALTH = """
WITH copies AS (
    SELECT fecha_ejecucion, min(n) AS times_loaded
    FROM (SELECT *, count(*) AS n FROM co_transacciones GROUP BY ALL) GROUP BY ALL
), runs AS (
    SELECT fecha_ejecucion, count(*) AS n_rows, count(*) FILTER (days IS NULL) AS n_undated,
        count(*) FILTER (days < 0) AS n_future, count(*) FILTER (days > 30) AS n_late,
        list(days ORDER BY days) FILTER (days >= 0) AS lags
    FROM (SELECT fecha_ejecucion, CAST(fecha_ejecucion - fecha AS INTEGER) AS days
        FROM co_transacciones)
    GROUP BY fecha_ejecucion
)
SELECT fecha_ejecucion, n_rows, times_loaded,
    CAST(fecha_ejecucion - lag(fecha_ejecucion) OVER (ORDER BY fecha_ejecucion) AS INTEGER)
        AS days_since_previous,
    n_undated, n_future, n_late,
    lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag
FROM runs JOIN copies USING (fecha_ejecucion)
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS missing_id, count(*) AS n_rows,
        coalesce(sum(valor) FILTER (isfinite(valor)), 0) AS total_valor,
        min(fecha) AS first_fecha, max(fecha) AS last_fecha
    FROM co_transacciones ANTI JOIN {table} USING ({dimension}_id) GROUP BY {dimension}_id
    """
    for dimension, table in [
        ("cliente", "co_clientes"),
        ("proveedor", "co_proveedores"),
    ]
)

REPORT_DISTORTION = """
WITH weighted AS (
    SELECT fecha_ejecucion, CASE WHEN isfinite(valor) THEN CAST(valor AS DOUBLE) ELSE 0 END AS amount,
        (SELECT count(*) FROM co_clientes AS c WHERE c.cliente_id = t.cliente_id) * greatest(1,
            (SELECT count(*) FROM co_proveedores AS p WHERE p.proveedor_id = t.proveedor_id)) AS weight
    FROM co_transacciones AS t
)
SELECT fecha_ejecucion, count(*) AS n_rows, count(*) FILTER (weight = 0) AS n_dropped,
    count(*) FILTER (weight > 1) AS n_multiplied, CAST(sum(weight) AS BIGINT) AS report_rows,
    sum(amount) AS lake_valor, coalesce(sum(amount) FILTER (weight = 0), 0) AS dropped_valor,
    sum(amount * weight) AS report_valor
FROM weighted GROUP BY fecha_ejecucion
"""

WAREHOUSE_DIFFERENCES = """
SELECT * EXCLUDE (in_lake),
    count(*) FILTER (in_lake) AS n_lake, count(*) FILTER (NOT in_lake) AS n_warehouse
FROM (
    SELECT *, true AS in_lake FROM co_transacciones UNION ALL SELECT *, false FROM dwh_transacciones
)
WHERE fecha_ejecucion >= DATE '2024-11-01'
GROUP BY ALL HAVING n_lake <> n_warehouse
"""
