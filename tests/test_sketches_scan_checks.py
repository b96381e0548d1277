"""Distinct-count sketches, the credential scan, PII masking and data checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import scan
from strata.plans import privacy
from strata.plans.model import LakehouseModel


def _within(df, exact_df, key, approx, exact):
    exact_df = exact_df.withColumnRenamed(key, "_key")
    rows = df.join(exact_df, df[key].eqNullSafe(exact_df["_key"]), "full_outer").collect()
    assert rows and all(r[approx] is not None and r[exact] is not None for r in rows)
    errors = [abs(r[approx] - r[exact]) / r[exact] for r in rows]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.25 and min(r[approx] for r in rows) >= 1


def test_approx_daily_customers_within_error(spark, sf001):
    m = LakehouseModel.from_source(spark, sf001)
    exact = m.fact_orders.filter(F.col("status") != "CANCELLED").groupBy("order_date").agg(
        F.countDistinct("customer_id").alias("exact")
    )
    _within(jobs.approx_daily_customers(spark, sf001), exact, "order_date", "approx_customer_count", "exact")


def test_approx_product_buyers_within_error(spark, sf001):
    m = LakehouseModel.from_source(spark, sf001)
    exact = m.fact_order_items.filter(F.col("status") != "CANCELLED").groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("exact")
    )
    _within(jobs.approx_product_buyers(spark, sf001), exact, "product_id", "approx_buyers", "exact")


def test_secret_scan_finds_kinds_and_skips_near_misses(spark):
    # Every credential below is made up for the test.
    files = spark.createDataFrame(
        [
            ("a.py", "token = 'dapi0123456789abcdef0123'"),
            ("b.md", "see https://x.blob/y?sv=1&SIG=abc%2Fdef"),
            ("c.env", "azure_client_secret = s3cr3t"),
            ("d.env", "AZURE_CLIENT_SECRET=<placeholder>"),
            ("e.txt", "dapi0123 is too short; xdapi0123456789abcdef0123 is inside a word"),
            ("subscriptions/f.json", "/subscriptions/12345678-1234-1234-1234-123456789012/rg"),
            ("SECURITY.md", "dapi0123456789abcdef0123"),
            ("bin.dat", None),
            ("exports/subscriptions/0db09939-42cf-8870-399a-c8c0d33aedf9/u.csv", "plain"),
        ],
        "file_path string, content string",
    )
    got = {(r["file_path"], r["label"]) for r in scan.scan_secret_patterns(files).collect()}
    assert got == {
        ("a.py", "access_token"),
        ("b.md", "signed_url_signature"),
        ("c.env", "client_secret_assignment"),
        ("subscriptions/f.json", "subscription_resource_id"),
        ("exports/subscriptions/0db09939-42cf-8870-399a-c8c0d33aedf9/u.csv", "subscription_resource_id"),
    }


def test_pii_masking_keeps_no_name_or_address(spark):
    # Names and addresses are made up for the test.
    dim = spark.createDataFrame(
        [("C1", "Ada Lovelace", "Ada@Example.com", "X", "CO", "West", None, None), ("C2", None, "not-an-email", "Y", "TX", "South", None, None)],
        "customer_id string, full_name string, email string, city string, state string, region string, created_at timestamp, updated_at timestamp",
    )
    rows = {r["customer_id"]: r for r in privacy.mask_customer_pii(dim, salt="s").collect()}
    assert rows["C1"]["full_name_masked"] == "A*** L***"
    assert rows["C1"]["email_masked"] == "A***@example.com" and rows["C1"]["email_domain"] == "example.com"
    assert rows["C2"]["full_name_masked"] is None and rows["C2"]["email_masked"] == "***"
    assert len(rows["C1"]["email_hash"]) == 64
    assert set(privacy.PII_CLASSIFICATION) == set(dim.columns)
