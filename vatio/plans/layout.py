"""Where the curated tables live: one catalog database and one folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from vatio.sources.catalog import DEFAULT_DATABASE, ensure_database
from vatio.sources.storage import new_folder, unique_name

CUSTOMERS_TABLE = "co_clientes"
SUPPLIERS_TABLE = "co_proveedores"
TRANSACTIONS_TABLE = "co_transacciones"
CURATED_TABLES = (CUSTOMERS_TABLE, SUPPLIERS_TABLE, TRANSACTIONS_TABLE)

CUSTOMER_REJECTS_TABLE = "co_clientes_rechazos"
SUPPLIER_REJECTS_TABLE = "co_proveedores_rechazos"
METRICS_TABLE = "co_metricas_curacion"


@dataclass(frozen=True)
class TableLayout:
    """A catalog database and the root folder under which each table has its folder."""

    root: str
    database: str = DEFAULT_DATABASE

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"


def sandbox_layout(spark: SparkSession, database_prefix: str = DEFAULT_DATABASE) -> TableLayout:
    """A layout of its own for one run: a fresh folder under the shared checkpoint root
    and a unique database located in it, so runs in one session never touch each
    other's tables and leave nothing in the session's default warehouse folder."""
    layout = TableLayout(root=new_folder(spark, "tables"), database=unique_name(database_prefix))
    ensure_database(spark, layout.database, f"{layout.root}/_database")
    return layout
