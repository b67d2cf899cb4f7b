"""What the cleaning queries should return, as DuckDB SQL. The tests compare the two."""

from meterlake.functions import expected_sql as rule

CAPITALISED_NAMES = f"""
SELECT cliente_id, nombre, {rule.title_case("nombre")} AS nombre_capitalizado FROM clientes_ext
"""

COMMENTS_WITHOUT_ACCENTS = f"""
SELECT transaccion_id, comentarios, {rule.strip_accents("comentarios")} AS comentarios_limpio
FROM transacciones_ext
"""

NATIONAL_PHONES = f"""
SELECT cliente_id, telefono, {rule.strip_country_code("telefono")} AS telefono_nacional
FROM clientes_ext
"""

ROWS_WITH_VALID_PHONE = f"""
SELECT * FROM (SELECT * REPLACE ({rule.strip_country_code("telefono")} AS telefono) FROM clientes_ext)
WHERE length(telefono) = 10
"""

ROWS_WITH_VALID_EMAIL = (
    f"SELECT * FROM clientes_ext WHERE {rule.is_valid_email('email')}"
)

# Compared as text, because DuckDB answers isnan from Parquet statistics, which leave NaN out.
COMPLETE_TRANSACTIONS = """
SELECT * FROM co_transacciones
WHERE COLUMNS(*) IS NOT NULL AND concat(valor, consumo_kwh) NOT LIKE '%nan%'
"""

EVENT_DATES = "SELECT event_id, ts, CAST(ts AS DATE) AS event_date FROM events"

MEASURES_FROM_WORDS = f"""
SELECT transaccion_id, {rule.parse_number_word("valor")} AS valor, {rule.parse_number_word("consumo_kwh")} AS consumo_kwh
FROM transacciones_ext
"""

MEASURES_FROM_NUMERALS = f"""
SELECT transaccion_id,
    CAST({rule.normalize_numeral("valor")} AS DOUBLE) AS valor,
    CAST({rule.normalize_numeral("consumo_kwh")} AS DOUBLE) AS consumo_kwh
FROM transacciones_ext
"""

MEASURES_AS_FLOATS = f"""
SELECT transaccion_id,
    CAST({rule.number("valor")} AS FLOAT) AS valor,
    CAST({rule.number("consumo_kwh")} AS FLOAT) AS consumo_kwh
FROM transacciones_ext
"""

BLANK_MEASURES_AS_ZERO = """
SELECT transaccion_id,
    CASE WHEN trim(valor, ' ') <> '' THEN valor ELSE '0' END AS valor,
    CASE WHEN trim(consumo_kwh, ' ') <> '' THEN consumo_kwh ELSE '0' END AS consumo_kwh
FROM transacciones_ext
"""

ORDER_LINES_AS_FLOATS = """
SELECT l_orderkey,
    CAST(coalesce(l_linenumber, 0) AS FLOAT) AS l_linenumber,
    CAST(coalesce(l_quantity, 0) AS FLOAT) AS l_quantity,
    CAST(coalesce(l_extendedprice, 0) AS FLOAT) AS l_extendedprice
FROM lineitem
"""

SUPPLIERS_WITH_RUN_DATE = """
SELECT *, DATE '2025-05-09' AS fecha_ejecucion, '2025' AS year, '05' AS month, '09' AS day
FROM proveedores_ext
"""
