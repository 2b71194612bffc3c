"""The transactions report: transactions of named customers, with customer and supplier
names, newest transaction date first.

Semantics: each transaction row pairs with every customer row of equal cliente_id whose
nombre is not null, and with every supplier row of equal proveedor_id (or a null
supplier name when none matches). Nothing is deduplicated, so repeated rows and repeated
loads multiply. Order: fecha descending with null dates last, then transaccion_id (then the other
columns, so that equal rows come in a reproducible order).

Plan: the left join to customers followed by the not-null filter is planned as an inner
join; both joins are equi-joins that adaptive execution broadcasts when a side is
measured small and otherwise sort-merges. Customers and suppliers holding a large share
of the transactions are salted, in the SQL form (SALTED_TRANSACTIONS_REPORT_SQL) and in
the DataFrame form (``vatio.operators.joins``), so no single task receives all their
rows. The global sort is a range exchange over (fecha, transaccion_id), so even a
date holding many rows is split by id; a top-k is planned as TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.operators.joins import salted_join

REPORT_COLUMNS = ["transaccion_id", "nombre_cliente", "nombre_proveedor", "fecha", "valor", "consumo_kwh"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("transaccion_id", T.LongType()),
        T.StructField("nombre_cliente", T.StringType()),
        T.StructField("nombre_proveedor", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("valor", T.FloatType()),
        T.StructField("consumo_kwh", T.FloatType()),
    ]
)

# The report as SQL over the curated tables of the current database.
TRANSACTIONS_REPORT_SQL = """
SELECT
    t.transaccion_id,
    c.nombre AS nombre_cliente,
    p.nombre AS nombre_proveedor,
    t.fecha,
    t.valor,
    t.consumo_kwh
FROM {transactions} t
LEFT JOIN {customers} c ON t.cliente_id = c.cliente_id
LEFT JOIN {suppliers} p ON t.proveedor_id = p.proveedor_id
WHERE c.nombre IS NOT NULL
ORDER BY t.fecha DESC NULLS LAST, t.transaccion_id ASC,
    nombre_cliente ASC NULLS LAST, nombre_proveedor ASC NULLS LAST,
    t.valor ASC NULLS LAST, t.consumo_kwh ASC NULLS LAST
"""


_ORDER = """ORDER BY t.fecha DESC NULLS LAST, t.transaccion_id ASC,
    nombre_cliente ASC NULLS LAST, nombre_proveedor ASC NULLS LAST,
    t.valor ASC NULLS LAST, t.consumo_kwh ASC NULLS LAST"""

# The report with hot keys spread: customers and suppliers holding more transactions than one
# of {tasks} tasks gets on average (so fewer than that many keys, broadcast) get theirs split
# over as many salts as they fill tasks, and their few customer or supplier rows repeated
# once per salt.
SALTED_TRANSACTIONS_REPORT_SQL = """
WITH t0 AS (SELECT * FROM {transactions}),
c0 AS (SELECT * FROM {customers}),
p0 AS (SELECT * FROM {suppliers}),
hot_c AS (
    SELECT cliente_id, ceil(count(*) * {tasks} / (SELECT count(*) FROM t0)) AS salts
    FROM t0 WHERE cliente_id IS NOT NULL GROUP BY cliente_id HAVING salts > 1),
hot_p AS (
    SELECT proveedor_id, ceil(count(*) * {tasks} / (SELECT count(*) FROM t0)) AS salts
    FROM t0 WHERE proveedor_id IS NOT NULL GROUP BY proveedor_id HAVING salts > 1),
t AS (
    SELECT /*+ BROADCAST(hc, hp) */ t0.*,
        pmod(xxhash64(t0.transaccion_id, t0.proveedor_id, t0.fecha, t0.valor, t0.consumo_kwh), coalesce(hc.salts, 1)) AS c_salt,
        pmod(xxhash64(t0.transaccion_id, t0.cliente_id, t0.fecha, t0.valor, t0.consumo_kwh), coalesce(hp.salts, 1)) AS p_salt
    FROM t0
    LEFT JOIN hot_c hc ON t0.cliente_id = hc.cliente_id
    LEFT JOIN hot_p hp ON t0.proveedor_id = hp.proveedor_id),
c AS (
    SELECT /*+ BROADCAST(hc) */ c0.cliente_id, c0.nombre, explode(sequence(0L, coalesce(hc.salts, 1) - 1)) AS c_salt
    FROM c0 LEFT JOIN hot_c hc ON c0.cliente_id = hc.cliente_id),
p AS (
    SELECT /*+ BROADCAST(hp) */ p0.proveedor_id, p0.nombre, explode(sequence(0L, coalesce(hp.salts, 1) - 1)) AS p_salt
    FROM p0 LEFT JOIN hot_p hp ON p0.proveedor_id = hp.proveedor_id)
SELECT
    t.transaccion_id,
    c.nombre AS nombre_cliente,
    p.nombre AS nombre_proveedor,
    t.fecha,
    t.valor,
    t.consumo_kwh
FROM t
LEFT JOIN c ON t.cliente_id = c.cliente_id AND t.c_salt = c.c_salt
LEFT JOIN p ON t.proveedor_id = p.proveedor_id AND t.p_salt = p.p_salt
WHERE c.nombre IS NOT NULL
""" + _ORDER


def report_sql(
    transactions: str = "co_transacciones",
    customers: str = "co_clientes",
    suppliers: str = "co_proveedores",
    partition: dict[str, str] | None = None,
    tasks: int = 1,
) -> str:
    """The report statement; with ``partition`` every table is restricted to that
    year/month/day, which reaches each scan as a partition filter. Hot customers and
    suppliers are split for a join over ``tasks`` tasks; with 1 the statement is the plain
    two left joins, leaving skew to adaptive execution."""
    def src(table: str) -> str:
        if not partition:
            return table
        cond = " AND ".join(f"`{k}` = '{v}'" for k, v in partition.items())
        return f"(SELECT * FROM {table} WHERE {cond})"

    names = {"transactions": src(transactions), "customers": src(customers), "suppliers": src(suppliers)}
    if tasks > 1:
        return SALTED_TRANSACTIONS_REPORT_SQL.format(**names, tasks=int(tasks))
    return TRANSACTIONS_REPORT_SQL.format(**names)


def join_customers(tx: DataFrame, customers: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Attach customer rows (nombre as nombre_cliente) to transactions, left join; a
    customer holding a large share of the transactions is spread over several tasks.
    ``counted`` is the table in which to look for such customers, if not ``tx``."""
    c = customers.select("cliente_id", F.col("nombre").alias("nombre_cliente"))
    return salted_join(tx, c, "cliente_id", "left", counted=counted)


def join_suppliers(tx: DataFrame, suppliers: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Attach supplier rows (nombre as nombre_proveedor); unmatched keep a null name. A
    dominant supplier is spread over several tasks; ``counted`` is the table in which to
    look for it, if not ``tx``."""
    p = suppliers.select("proveedor_id", F.col("nombre").alias("nombre_proveedor"))
    return salted_join(tx, p, "proveedor_id", "left", counted=counted)


def order_by_date_desc(df: DataFrame) -> DataFrame:
    """Newest transaction date first, null dates last, then by transaccion_id; rows equal
    in both follow the remaining columns, so a top-k cut is reproducible."""
    return df.orderBy(
        F.desc_nulls_last("fecha"),
        F.asc("transaccion_id"),
        *[F.asc_nulls_last(c) for c in ("nombre_cliente", "nombre_proveedor", "valor", "consumo_kwh") if c in df.columns],
    )


def transactions_report_frame(
    tx: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """The report over curated DataFrames, the same rows and order as the SQL form."""
    joined = join_suppliers(join_customers(tx, customers), suppliers, counted=tx)
    named = joined.where(F.col("nombre_cliente").isNotNull()).select(*REPORT_COLUMNS)
    return order_by_date_desc(named)


def top_k_recent(tx: DataFrame, customers: DataFrame, suppliers: DataFrame, k: int = 100) -> DataFrame:
    """The first k rows of the report, without joining the others.

    Every transaction of a named customer gives at least one row, so the report's first k
    rows belong to the first k of these transactions and those equal to them in date and
    number. Only they are joined."""
    named = customers.where(F.col("nombre").isNotNull()).select("cliente_id")
    known = tx.join(named, "cliente_id", "left_semi")
    keys = known.select(F.col("fecha").alias("newest_fecha"), F.col("transaccion_id").alias("newest_id"))
    first = keys.orderBy(F.desc_nulls_last("newest_fecha"), "newest_id").limit(k).distinct()
    same = F.col("fecha").eqNullSafe(F.col("newest_fecha")) & (F.col("transaccion_id") == F.col("newest_id"))
    newest = known.join(F.broadcast(first), same, "left_semi")  # at most k keys
    return transactions_report_frame(newest, customers, suppliers).limit(k)
