"""Handing customers what is stored about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.plans.layout import CUSTOMER_REJECTS_TABLE, CUSTOMERS_TABLE, TRANSACTIONS_TABLE, TableLayout

SOURCES = {CUSTOMERS_TABLE: CUSTOMERS_TABLE, CUSTOMER_REJECTS_TABLE: "quarantine", TRANSACTIONS_TABLE: TRANSACTIONS_TABLE}
COLUMNS = {
    "cliente_id": "bigint", "source": "string", "run_date": "date", "nombre": "string", "tipo_cliente": "string", "email": "string",
    "telefono": "string", "reason": "string", "transaccion_id": "bigint", "proveedor_id": "bigint", "fecha": "date", "valor": "float",
    "consumo_kwh": "float", "comentarios": "string",
}
FILES_PER_CUSTOMER = 8  # at most; more than one only for customers with many rows


def customer_data_request(spark: SparkSession, layout: TableLayout, ids: DataFrame, folder: str) -> DataFrame:
    """Collect every stored row of the customers in ``ids`` (cliente_id), from all loads of
    the customer table, its quarantine and the transactions.

    The rows are written to ``folder``, which must not exist yet, in one folder per customer
    (cliente_id=...) that holds nobody else's. Columns that a source lacks are null. Ids that
    are null, listed twice or held by no row make no difference. Returns the written rows."""
    listed = ids.select("cliente_id").where("cliente_id IS NOT NULL").distinct()
    found = []
    for table, source in SOURCES.items():
        if spark.catalog.tableExists(layout.name(table)):
            rows = spark.table(layout.name(table)).join(listed, "cliente_id", "left_semi")
            rows = rows.withColumns({"source": F.lit(source), "run_date": F.col("fecha_ejecucion")})
            found.append(rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()]))
    share = F.pmod(F.xxhash64("transaccion_id", "run_date"), F.lit(FILES_PER_CUSTOMER))
    reduce(DataFrame.unionByName, found).repartition("cliente_id", share).write.partitionBy("cliente_id").parquet(folder)
    schema = ", ".join(f"{c} {kind}" for c, kind in COLUMNS.items())
    return spark.read.schema(schema).parquet(folder).select(*COLUMNS)
