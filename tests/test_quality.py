"""Data-quality checks on raw rows built here."""

from collections import Counter

from helpers import CUSTOMER_DDL, SUPPLIER_DDL, TX_DDL, raw_frames
from vatio.operators import cleaning, quality


def test_customer_rejects_and_curated_make_the_raw_rows(spark):
    raw, _, _ = raw_frames(spark)
    rejects = quality.customer_rejects(raw)
    kept_ids = Counter(r.cliente_id for r in cleaning.curate_customers_frame(raw, "2025-05-09").collect())
    rej = Counter(r.cliente_id for r in rejects.collect())
    assert kept_ids + rej == Counter(r.cliente_id for r in raw.collect())
    assert {r.cliente_id: r.reason for r in rejects.collect()} == {3: "null_field", 4: "invalid_email"}


def test_reject_reason_order(spark):
    # made-up customer rows for the test
    raw = spark.createDataFrame([(1, None, "t", "bad", "1"), (2, "n", "t", "bad", "1"),
                                 (3, "n", "t", "a@b.co", "1")], CUSTOMER_DDL)
    got = {r.cliente_id: r.reason for r in quality.customer_rejects(raw).collect()}
    assert got == {1: "null_field", 2: "invalid_email", 3: "invalid_phone"}


def test_supplier_rejects_name_null_columns(spark):
    raw = spark.createDataFrame([(1, None, None), (2, "x", None), (3, "", "")], SUPPLIER_DDL)
    got = {r.proveedor_id: r.null_columns for r in quality.supplier_rejects(raw).collect()}
    assert got == {1: "nombre,region", 2: "region"}


def test_conflicting_customer_records(spark):
    raw = spark.createDataFrame([
        (1, "a", "t", "e", "p"), (1, "a", "t", "e", "p"),
        (2, "a", "t", "e", "p"), (2, "A", "t", None, "p"),
        (3, "a", "t", "e", "p"),
    ], CUSTOMER_DDL)
    got = {r.cliente_id: (r.copies, r.versions, r.differing_columns)
           for r in quality.conflicting_customer_records(raw).collect()}
    assert got == {1: (2, 1, ""), 2: (2, 2, "nombre,email")}


def test_duplicate_transaction_ids(spark):
    _, _, raw = raw_frames(spark)
    got = {r.transaccion_id: (r.copies, r.versions) for r in quality.duplicate_transaction_ids(raw).collect()}
    assert got == {100: (2, 1)}


def test_column_profile(spark):
    raw = spark.createDataFrame([(1, "a", None), (1, " ", "x"), (2, "\t", "x")], SUPPLIER_DDL)
    got = {r.column_name: (r.rows, r.nulls, r.blanks, r.distinct_values)
           for r in quality.raw_column_profile({"proveedores_ext": raw}).collect()}
    assert got == {"proveedor_id": (3, 0, 0, 2), "nombre": (3, 0, 1, 3), "region": (3, 1, 0, 1)}


def test_date_audit_categories(spark):
    rows = [(i, 1, 1, f, "1", "1", None) for i, f in enumerate(
        [None, "sin fecha", "", "2025-06-01", "2025-01-01", "2025-05-01", "2025-02-07", "2025-02-08"])]
    raw = spark.createDataFrame(rows, TX_DDL)
    got = {r.category: r.rows for r in quality.transaction_date_audit(raw, "2025-05-09", 90).collect()}
    assert got == {"missing": 1, "unreadable": 2, "future": 1, "late": 2, "on_time": 2}


def test_unparsed_values(spark):
    _, _, raw = raw_frames(spark)
    got = {(r.column_name, r.raw_text): r.rows for r in quality.unparsed_measure_values(raw).collect()}
    assert got == {("valor", "N/A"): 1}
    dates = {r.raw_text: r.rows for r in quality.unparsed_dates(raw).collect()}
    assert dates == {}


def test_email_domains(spark):
    raw = spark.createDataFrame([(1, "n", "t", "a@X.co", "p"), (1, "n", "t", "b@x.CO\n", "p"),
                                 (2, "n", "t", "c@x.co", "p"), (3, "n", "t", "bad@", "p")], CUSTOMER_DDL)
    got = {r.domain: (r.rows, r.customers) for r in quality.email_domain_profile(raw).collect()}
    assert got == {"x.co": (3, 2)}
