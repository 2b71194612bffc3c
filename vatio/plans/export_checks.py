"""Checks of a raw export folder, run before (or beside) curation.

Each job takes the Spark session and the export folder, reads the raw tables under their
declared schemas and returns one aggregated DataFrame; none writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.functions.numbers import SPANISH_NUMBER_WORDS
from vatio.operators import quality
from vatio.sources import exports

# SQL (DuckDB) stating what each check returns, over the raw tables as views named after them.
# It restates the rules: the email pattern with an optional final line feed, the number
# rule (word list, then a guarded cast of the text with commas as dots) and the date
# rule (yyyy-m-d at the start).
_EMAIL_RE = r"'^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?$'"
_NUMBER_RE = r"'^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_DATE_RE = r"'(?s)^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?\s*$'"


def _number_sql(x: str) -> str:
    words = " ".join(f"WHEN '{w}' THEN {float(v)}" for w, v in SPANISH_NUMBER_WORDS.items())
    dotted = f"replace({x}, ',', '.')"
    return (
        f"(CASE lower({x}) {words} ELSE CASE WHEN regexp_matches({dotted}, {_NUMBER_RE}) "
        f"THEN CAST(regexp_replace({dotted}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END END)"
    )


def _date_sql(x: str) -> str:
    parts = [f"regexp_extract({x}, {_DATE_RE}, {i})" for i in (1, 2, 3)]
    return (
        f"(CASE WHEN regexp_matches({x}, {_DATE_RE}) THEN try_cast({parts[0]} || '-' || "
        f"lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0') AS DATE) END)"
    )


def _profile_sql() -> str:
    parts = []
    for table, schema in exports.RAW_SCHEMAS.items():
        for f in schema.fields:
            text = f.dataType.simpleString() == "string"
            blanks = f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')" if text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
                f"CAST({blanks} AS BIGINT) AS blanks, "
                f"count(DISTINCT {f.name}) AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()

DUPLICATE_TRANSACTION_IDS_SQL = """SELECT transaccion_id, sum(n) AS copies, count(*) AS versions
FROM (SELECT transaccion_id, cliente_id, proveedor_id, fecha, valor, consumo_kwh, comentarios, count(*) AS n
      FROM transacciones_ext GROUP BY ALL) v
GROUP BY transaccion_id HAVING sum(n) >= 2"""

CONFLICTING_CUSTOMER_RECORDS_SQL = """WITH v AS (SELECT cliente_id, nombre, tipo_cliente, email, telefono, count(*) AS n
           FROM clientes_ext GROUP BY ALL),
g AS (SELECT cliente_id, sum(n) AS copies, count(*) AS versions,
             count(DISTINCT nombre) + max(CASE WHEN nombre IS NULL THEN 1 ELSE 0 END) AS a,
             count(DISTINCT tipo_cliente) + max(CASE WHEN tipo_cliente IS NULL THEN 1 ELSE 0 END) AS b,
             count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS c,
             count(DISTINCT telefono) + max(CASE WHEN telefono IS NULL THEN 1 ELSE 0 END) AS d
      FROM v GROUP BY cliente_id)
SELECT cliente_id, copies, versions,
       concat_ws(',', CASE WHEN a > 1 THEN 'nombre' END, CASE WHEN b > 1 THEN 'tipo_cliente' END,
                 CASE WHEN c > 1 THEN 'email' END, CASE WHEN d > 1 THEN 'telefono' END) AS differing_columns
FROM g WHERE copies >= 2"""

EMAIL_DOMAIN_PROFILE_SQL = f"""SELECT lower(regexp_replace(split_part(email, '@', -1), '\\n$', '')) AS domain,
       count(*) AS rows, count(DISTINCT cliente_id) AS customers
FROM clientes_ext WHERE regexp_matches(email, {_EMAIL_RE}) GROUP BY ALL"""

UNPARSED_MEASURE_VALUES_SQL = f"""SELECT 'valor' AS column_name, valor AS raw_text, count(*) AS rows FROM transacciones_ext
WHERE valor IS NOT NULL AND trim(valor, ' ') <> '' AND {_number_sql('valor')} IS NULL GROUP BY valor
UNION ALL
SELECT 'consumo_kwh', consumo_kwh, count(*) FROM transacciones_ext
WHERE consumo_kwh IS NOT NULL AND trim(consumo_kwh, ' ') <> '' AND {_number_sql('consumo_kwh')} IS NULL
GROUP BY consumo_kwh"""

UNPARSED_DATES_SQL = f"""SELECT fecha AS raw_text, count(*) AS rows FROM transacciones_ext
WHERE fecha IS NOT NULL AND {_date_sql('fecha')} IS NULL GROUP BY fecha"""




def raw_column_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every column of the three exports."""
    tables = {t: exports.read_export(spark, export_dir, t) for t in exports.RAW_SCHEMAS}
    return quality.raw_column_profile(tables)


def duplicate_transaction_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Transaction ids exported more than once, with copies and distinct versions."""
    return quality.duplicate_transaction_ids(exports.read_export(spark, export_dir, exports.TRANSACTIONS))


def conflicting_customer_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Customer ids exported more than once, with the fields their copies disagree on."""
    return quality.conflicting_customer_records(exports.read_export(spark, export_dir, exports.CUSTOMERS))


def email_domain_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows and customers per email domain among emails that pass the curation pattern."""
    return quality.email_domain_profile(exports.read_export(spark, export_dir, exports.CUSTOMERS))


def unparsed_measure_values(spark: SparkSession, export_dir: str) -> DataFrame:
    """Amount and consumption texts that would silently become 0, with their rows."""
    return quality.unparsed_measure_values(exports.read_export(spark, export_dir, exports.TRANSACTIONS))


def unparsed_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Date texts that give no date, with their rows."""
    return quality.unparsed_dates(exports.read_export(spark, export_dir, exports.TRANSACTIONS))


# The expected-result SQL of each check, by check name.
EXPECTED_SQL = {
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "conflicting_customer_records": CONFLICTING_CUSTOMER_RECORDS_SQL,
    "email_domain_profile": EMAIL_DOMAIN_PROFILE_SQL,
    "unparsed_measure_values": UNPARSED_MEASURE_VALUES_SQL,
    "unparsed_dates": UNPARSED_DATES_SQL,
}
