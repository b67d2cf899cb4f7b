"""What the analyses should return, as plain DuckDB SQL. The tests compare the two."""

from meterlake.plans.expected_sql import (
    LATEST_TRANSACTIONS,
    TRANSACTION_VALUE_COLUMNS,
    deduplicate_by_max_sql,
    latest_customers_sql,
    latest_suppliers_sql,
)

_MONTH = "CAST(date_trunc('month', fecha) AS DATE)"
_VALID_CONSUMPTION_FILTER = (
    "fecha IS NOT NULL AND isfinite(consumo_kwh) AND consumo_kwh > 0"
)
_FINITE_MEASURES_FILTER = "isfinite(valor) AND isfinite(consumo_kwh)"
_SUPPLIER_REGIONS = (
    f"(SELECT proveedor_id, region FROM {latest_suppliers_sql('region')})"
)

REPEATED_CHARGES = """
WITH charges AS (
    SELECT DISTINCT transaccion_id, cliente_id, proveedor_id, fecha, valor
    FROM co_transacciones WHERE isfinite(valor) AND valor > 0
)
SELECT c.*, o.transaccion_id AS original_id, CAST(c.fecha - o.fecha AS INTEGER) AS days_apart
FROM charges AS c JOIN charges AS o USING (cliente_id, proveedor_id, valor)
WHERE c.transaccion_id <> o.transaccion_id
    AND (c.fecha - o.fecha BETWEEN 1 AND 3 OR c.fecha = o.fecha AND o.transaccion_id < c.transaccion_id)
QUALIFY row_number() OVER (
    PARTITION BY c.transaccion_id, cliente_id, proveedor_id, c.fecha, valor
    ORDER BY o.fecha, o.transaccion_id) = 1
"""

OUTLYING_PRICES = f"""
SELECT transaccion_id, proveedor_id, fecha, unit_price, median(unit_price) OVER market AS median_price
FROM (
    SELECT *, CAST(valor AS DOUBLE) / CAST(consumo_kwh AS DOUBLE) AS unit_price FROM co_transacciones
    WHERE {_VALID_CONSUMPTION_FILTER} AND proveedor_id IS NOT NULL AND isfinite(valor) AND valor > 0
)
WINDOW market AS (PARTITION BY proveedor_id, {_MONTH})
QUALIFY count(*) OVER market >= 5 AND (unit_price > 2 * median_price OR unit_price < median_price / 2)
"""

CONSUMPTION_SPIKES = f"""
WITH months AS (
    SELECT cliente_id, {_MONTH} AS month_start, sum(consumo_kwh) AS kwh
    FROM co_transacciones WHERE {_VALID_CONSUMPTION_FILTER} GROUP BY ALL
), judged AS (
    SELECT m.*, avg(earlier.kwh) AS baseline_kwh
    FROM months AS m JOIN months AS earlier USING (cliente_id)
    WHERE date_diff('month', earlier.month_start, m.month_start) BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) = 3
)
SELECT *, CASE WHEN kwh > baseline_kwh THEN 'up' ELSE 'down' END AS direction
FROM judged WHERE kwh > 3 * baseline_kwh OR kwh < baseline_kwh / 3
"""

BILLING_GAPS = """
SELECT cliente_id, fecha AS last_billed,
    lead(fecha) OVER (PARTITION BY cliente_id ORDER BY fecha) AS next_billed,
    CAST(coalesce(next_billed, DATE '2024-12-31') - fecha AS INTEGER) AS gap_days
FROM (
    SELECT DISTINCT cliente_id, fecha FROM co_transacciones
    WHERE year(fecha) = 2024 AND cliente_id IS NOT NULL
)
QUALIFY gap_days > 45
"""

MONTHLY_STATEMENTS = f"""
WITH months AS (
    SELECT cliente_id, {_MONTH} AS month_start, count(*) AS n_transactions,
        sum(consumo_kwh) AS kwh, sum(valor) AS amount
    FROM {LATEST_TRANSACTIONS}
    WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL AND {_FINITE_MEASURES_FILTER} GROUP BY ALL
)
SELECT m.*,
    sum(m.amount) OVER (PARTITION BY m.cliente_id, year(m.month_start) ORDER BY m.month_start)
        AS amount_ytd,
    earlier.kwh AS previous_kwh
FROM months AS m LEFT JOIN months AS earlier
    ON earlier.cliente_id = m.cliente_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
"""

REVENUE_CLASSES = """
WITH ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS so_far,
        sum(revenue) OVER () AS total
    FROM (
        SELECT cliente_id, sum(valor) AS revenue FROM co_transacciones
        WHERE cliente_id IS NOT NULL AND isfinite(valor) GROUP BY ALL HAVING revenue > 0
    )
    WINDOW ranking AS (ORDER BY revenue DESC, cliente_id)
)
SELECT cliente_id, revenue, place, so_far / total AS cumulative_share,
    CASE WHEN so_far - revenue < 0.8 * total THEN 'A'
        WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

COHORT_RETENTION = """
WITH active AS (
    SELECT *, min(billed) OVER (PARTITION BY cliente_id) AS cohort
    FROM (SELECT DISTINCT cliente_id, month(fecha) AS billed FROM co_transacciones
        WHERE year(fecha) = 2024 AND cliente_id IS NOT NULL)
), cells AS (
    SELECT cohort, count(DISTINCT cliente_id) AS cohort_size, unnest(range(13 - cohort)) AS since
    FROM active GROUP BY cohort
)
SELECT make_date(2024, cells.cohort, 1) AS cohort_month, CAST(since AS INTEGER) AS months_since,
    cohort_size, count(cliente_id) AS n_active, count(cliente_id) / cohort_size AS retention
FROM cells LEFT JOIN active ON active.cohort = cells.cohort AND billed = cells.cohort + since
GROUP BY cells.cohort, since, cohort_size
"""

DORMANT_CUSTOMERS = f"""
SELECT cliente_id, nombre, email, telefono,
    (SELECT max(fecha) FROM co_transacciones AS t
        WHERE t.cliente_id = c.cliente_id AND fecha < DATE '2024-10-01') AS last_billed
FROM {latest_customers_sql("nombre, email, telefono")} AS c
SEMI JOIN (FROM co_clientes WHERE fecha_ejecucion < DATE '2024-10-01') USING (cliente_id)
ANTI JOIN (FROM co_transacciones WHERE fecha BETWEEN DATE '2024-10-01' AND DATE '2024-12-31')
    USING (cliente_id)
"""

IDENTITY_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT cliente_id, 'email ' || lower(email) AS contact FROM co_clientes
        UNION SELECT cliente_id, 'phone ' || telefono FROM co_clientes
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT DISTINCT a.cliente_id AS one, b.cliente_id AS other
    FROM contacts AS a JOIN contacts AS b USING (contact)
), reached AS (
    SELECT DISTINCT cliente_id, cliente_id AS one FROM co_clientes
    UNION SELECT cliente_id, other FROM reached JOIN links USING (one)
)
SELECT cliente_id, min(one) AS group_id, count(*) AS group_size FROM reached GROUP BY cliente_id
"""

SUPPLIER_SETTLEMENTS = f"""
SELECT proveedor_id, {_MONTH} AS month_start, nombre, count(DISTINCT cliente_id) AS n_customers,
    sum(consumo_kwh) AS kwh,
    coalesce(sum(valor) FILTER (valor > 0), 0) AS charged,
    coalesce(sum(-valor) FILTER (valor < 0), 0) AS refunded,
    sum(valor) FILTER (valor > 0 AND consumo_kwh > 0)
        / sum(consumo_kwh) FILTER (valor > 0 AND consumo_kwh > 0) AS unit_price
FROM {LATEST_TRANSACTIONS} LEFT JOIN {latest_suppliers_sql()} USING (proveedor_id)
WHERE proveedor_id IS NOT NULL AND fecha IS NOT NULL AND {_FINITE_MEASURES_FILTER} GROUP BY ALL
"""

MARKET_SHARES = f"""
WITH shares AS (
    SELECT *, kwh / sum(kwh) OVER (PARTITION BY region, month_start) AS share
    FROM (
        SELECT proveedor_id, {_MONTH} AS month_start, region, sum(consumo_kwh) AS kwh
        FROM co_transacciones JOIN {_SUPPLIER_REGIONS} USING (proveedor_id) WHERE {_VALID_CONSUMPTION_FILTER} GROUP BY ALL
    )
)
SELECT *,
    CAST(rank() OVER (PARTITION BY region, month_start ORDER BY kwh DESC) AS INTEGER) AS share_rank,
    sum(share * share) OVER (PARTITION BY region, month_start) AS concentration
FROM shares
"""

LARGEST_CUSTOMERS = f"""
SELECT proveedor_id,
    CAST(row_number() OVER (PARTITION BY proveedor_id ORDER BY kwh DESC, cliente_id) AS INTEGER)
        AS place,
    cliente_id, nombre, kwh
FROM (
    SELECT proveedor_id, cliente_id, sum(consumo_kwh) AS kwh FROM co_transacciones
    WHERE proveedor_id IS NOT NULL AND cliente_id IS NOT NULL AND isfinite(consumo_kwh) GROUP BY ALL
) LEFT JOIN {latest_customers_sql()} USING (cliente_id)
QUALIFY place <= 10
"""

SUPPLIER_SWITCHES = f"""
WITH main AS (
    SELECT cliente_id, {_MONTH} AS month_start, proveedor_id, sum(consumo_kwh) AS bought
    FROM co_transacciones
    WHERE {_VALID_CONSUMPTION_FILTER} AND cliente_id IS NOT NULL AND proveedor_id IS NOT NULL
    GROUP BY cliente_id, month_start, proveedor_id
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id, month_start ORDER BY bought DESC, proveedor_id) = 1
), moves AS (
    SELECT *, lag(proveedor_id) OVER (PARTITION BY cliente_id ORDER BY month_start) AS earlier
    FROM main
)
SELECT month_start, earlier AS from_proveedor_id, proveedor_id AS to_proveedor_id,
    count(*) AS n_customers, sum(bought) AS kwh
FROM moves WHERE earlier <> proveedor_id GROUP BY ALL
"""

REGION_TYPE_TOTALS = f"""
SELECT CAST(grouping(region, tipo_cliente, quarter_start) AS INTEGER) AS subtotal_level,
    region, tipo_cliente, quarter_start, count(*) AS n_rows,
    count(DISTINCT cliente_id) AS n_customers, sum(consumo_kwh) AS kwh, sum(valor) AS amount
FROM (SELECT *, CAST(date_trunc('quarter', fecha) AS DATE) AS quarter_start FROM co_transacciones)
LEFT JOIN {_SUPPLIER_REGIONS} USING (proveedor_id)
LEFT JOIN {latest_customers_sql("tipo_cliente")} USING (cliente_id)
WHERE {_FINITE_MEASURES_FILTER}
GROUP BY CUBE (region, tipo_cliente, quarter_start) HAVING count(*) > 0
"""


def daily_demand_sql(transactions: str, year: int) -> str:
    first_day = f"DATE '{year}-01-01'"
    return f"""
    WITH billed AS (
        SELECT region, fecha, CAST(sum(consumo_kwh) AS DOUBLE) AS kwh
        FROM {transactions} JOIN {_SUPPLIER_REGIONS} USING (proveedor_id)
        WHERE year(fecha) = {year} AND isfinite(consumo_kwh) GROUP BY ALL
    ), days AS (
        SELECT region, fecha, coalesce(kwh, 0) AS kwh
        FROM (SELECT region, {first_day} + CAST(unnest(range(366)) AS INTEGER) AS fecha
            FROM (SELECT DISTINCT region FROM billed))
        LEFT JOIN billed USING (region, fecha) WHERE year(fecha) = {year}
    )
    SELECT *,
        CASE WHEN fecha >= {first_day} + 6
            THEN avg(kwh) OVER (PARTITION BY region ORDER BY fecha ROWS 6 PRECEDING) END AS kwh_7d,
        row_number() OVER (PARTITION BY region ORDER BY kwh DESC, fecha) = 1 AS is_peak
    FROM days
    """


DAILY_DEMAND = daily_demand_sql("co_transacciones", 2024)

_VERSIONS_BY_MONTH_CLOSE = f"""(
    SELECT *, (transaccion_id, month_start) AS month_of_id FROM co_transacciones
    JOIN (SELECT DISTINCT transaccion_id, {_MONTH} AS month_start FROM co_transacciones)
        USING (transaccion_id)
    WHERE fecha_ejecucion <= last_day(month_start) + 10
)"""
_RESTATEMENT_COLUMNS = f"""transaccion_id, proveedor_id, {_MONTH} AS month_start,
    if(isfinite(valor), valor, 0)::DOUBLE AS amount,
    if(isfinite(consumo_kwh), consumo_kwh, 0)::DOUBLE AS kwh"""

RESTATED_MONTHS = f"""
WITH at_close AS (FROM {deduplicate_by_max_sql(_VERSIONS_BY_MONTH_CLOSE, "month_of_id", f"fecha_ejecucion, {TRANSACTION_VALUE_COLUMNS}")}),
sides AS (
    SELECT true AS closed, {_RESTATEMENT_COLUMNS} FROM at_close WHERE {_MONTH} = at_close.month_start
    UNION ALL SELECT false, {_RESTATEMENT_COLUMNS} FROM {LATEST_TRANSACTIONS} WHERE fecha IS NOT NULL
), ids AS (
    SELECT transaccion_id, proveedor_id, month_start,
        sum(if(closed, amount, 0)) AS closed_amount, sum(if(closed, kwh, 0)) AS closed_kwh,
        sum(if(closed, 0, amount)) AS final_amount, sum(if(closed, 0, kwh)) AS final_kwh,
        count(*) = 1 OR min(amount) <> max(amount) OR min(kwh) <> max(kwh) AS differs
    FROM sides GROUP BY ALL
)
SELECT proveedor_id, month_start, sum(closed_amount) AS closed_amount, sum(closed_kwh) AS closed_kwh,
    sum(final_amount) AS final_amount, sum(final_kwh) AS final_kwh,
    count(*) FILTER (known IS NULL) AS n_late, count(*) FILTER (known AND differs) AS n_corrected
FROM ids LEFT JOIN (SELECT transaccion_id, month_start, true AS known FROM at_close)
    USING (transaccion_id, month_start)
GROUP BY ALL
"""

PRORATED_CONSUMPTION = f"""
WITH bills AS (
    SELECT cliente_id, fecha, sum(consumo_kwh) AS billed,
        fecha - lag(fecha) OVER (PARTITION BY cliente_id ORDER BY fecha) AS gap
    FROM {LATEST_TRANSACTIONS}
    WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL AND isfinite(consumo_kwh) GROUP BY cliente_id, fecha
), days AS (
    SELECT cliente_id, billed / span AS kwh, fecha - CAST(unnest(range(span)) AS INTEGER) AS fecha
    FROM (SELECT *, if(gap <= 45, gap, 30) AS span FROM bills)
)
SELECT cliente_id, {_MONTH} AS month_start, CAST(count(*) AS INTEGER) AS days_covered, sum(kwh) AS kwh
FROM days GROUP BY ALL
"""

COMMON_TERMS = rf"""
WITH usage AS (
    SELECT month_start, term, count(*) AS n_comments
    FROM (
        SELECT {_MONTH} AS month_start,
            unnest(list_distinct(regexp_extract_all(lower(comentarios), '[\pL\pM]+'))) AS term
        FROM co_transacciones WHERE fecha IS NOT NULL
    )
    WHERE length(term) >= 5 GROUP BY ALL
)
SELECT month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY n_comments DESC, term) AS INTEGER)
        AS place,
    term, n_comments
FROM usage QUALIFY place <= 20
"""
