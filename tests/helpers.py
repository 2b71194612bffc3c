"""Small builders shared by the tests."""

from vatio.plans.layout import sandbox_layout

CUSTOMER_DDL = "cliente_id bigint, nombre string, tipo_cliente string, email string, telefono string"
SUPPLIER_DDL = "proveedor_id bigint, nombre string, region string"
TX_DDL = ("transaccion_id bigint, cliente_id bigint, proveedor_id bigint, fecha string, "
          "valor string, consumo_kwh string, comentarios string")

# made-up raw export rows for the tests, with repeats, nulls and unknown ids
CUSTOMERS = [
    (1, "ana GÓMEZ", "residencial", "ana@mail.co", "3001234567"),
    (1, "ana GÓMEZ", "residencial", "ana@mail.co", "3001234567"),
    (2, "JOSÉ ruiz", "COMERCIAL", "jose@mail.co", "573007654321"),
    (3, None, "residencial", "x@mail.co", "3000000000"),
    (4, "luz", "oficial", "luz@", "3000000001"),
]
SUPPLIERS = [(10, "energía SOLAR", "región andina"), (11, "eólica", None), (10, "energía SOLAR", "región andina")]
TRANSACTIONS = [
    (100, 1, 10, "2025-05-01 10:00:00", "100,5", "10", "nota"),
    (100, 1, 10, "2025-05-01 10:00:00", "100,5", "10", "nota"),
    (101, 2, 11, "2025-04-30", "mil", "veinte", None),
    (102, 2, 99, None, "N/A", "", "sin fecha"),
    (103, None, None, "2025-05-02", "5", "2", "x"),
    (104, -1, 10, "2025-05-03", "7", "3", "y"),
]


def raw_frames(spark):
    return (
        spark.createDataFrame(CUSTOMERS, CUSTOMER_DDL),
        spark.createDataFrame(SUPPLIERS, SUPPLIER_DDL),
        spark.createDataFrame(TRANSACTIONS, TX_DDL),
    )


def layout(spark):
    return sandbox_layout(spark)


def same_rows(got, want, rel=1e-6):
    """True when two lists of rows are equal as multisets (floats within ``rel``)."""
    import math

    def key(row):
        return tuple((v is None, f"{v:.5g}" if isinstance(v, float) else str(v)) for v in row)

    if len(got) != len(want):
        return False
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
