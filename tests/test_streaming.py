"""Incremental refresh with Structured Streaming over landed JSON-lines files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pytest

import seed
from strata.plans.model import LakehouseModel
from strata.sources.files import land_json_batches
from strata.streaming import refresh, runs
from strata.streaming.refresh import Lakehouse
from strata.streaming.tables import TABLE_NAMES
from strata.streaming.workspace import Workspace


def counts(lake):
    return {r["table_name"]: r["row_count"] for r in lake.row_counts().collect()}


def rows(df):
    """Published rows without processing times, in a fixed order."""
    return sorted(map(repr, df.drop("_ingested_at", "_quarantined_at").collect()))


def assert_same_tables(lake, expected):
    for name in TABLE_NAMES:
        assert rows(lake.read(name)) == rows(expected.table(name)), name


@pytest.fixture
def lake(spark):
    return Lakehouse(spark, Workspace.create(spark))


def test_daily_refreshes_equal_one_over_all_files(spark, lake):
    landing = seed.landing_tables(spark)
    runs.refresh_daily(lake, landing, daily=None)
    assert_same_tables(lake, LakehouseModel(landing))
    daily = {r["order_date"]: r["revenue"] for r in lake.read("gold_daily_sales").collect()}
    assert daily[dt.date(2026, 3, 2)] == Decimal("130.00")  # the late order restated its day
    before = rows(lake.refresh_log())
    assert lake.refresh() is False and rows(lake.refresh_log()) == before
    assert runs.land_files(landing, lake.ws.landing_root) == 0
    log = {(r["table_name"], str(r["landing_date"])): r for r in runs.log_by_date(lake.refresh_log()).collect()}
    assert len(log) == 11 * 3 - 6  # customers and products land nothing on the third day
    assert [log["silver_orders", d]["batch_id"] for d in ("2026-03-04", "2026-04-07", "2026-05-03")] == [0, 1, 2]
    late = log["silver_orders", "2026-04-07"]
    assert (late["input_rows"], late["rows_written"]) == (3, 2)  # one order was sent twice


def test_landing_time_decides_the_winner_not_the_file_clock(spark, lake):
    landing = seed.landing_tables(spark)
    runs.land_files(landing, lake.ws.landing_root)
    # The files' clocks contradict the landing times: the oldest looks newest.
    for at, path in enumerate(sorted(Path(lake.ws.landing_root.removeprefix("file:")).glob("landing/*/*/*.json"), reverse=True)):
        os.utime(path, (at * 1000, at * 1000))
    lake.refresh()
    assert_same_tables(lake, LakehouseModel(landing))


@pytest.mark.parametrize(("step", "done_first"), [("write_folder_once", False), ("write_text_once", False), ("write_text_once", True)])
def test_restart_after_a_crash_gives_the_same_tables_and_log(spark, lake, monkeypatch, step, done_first):
    landing = seed.landing_tables(spark)
    runs.land_until(landing, lake.ws, "2026-03-04")
    lake.refresh()
    runs.land_until(landing, lake.ws, "2026-05-03")
    whole = getattr(refresh, step)

    def crash(first, *others):
        path = next(x for x in (first, *others) if isinstance(x, str))
        if "silver_orders" in path or "bronze_products" in path:
            if done_first:
                whole(first, *others)
            raise RuntimeError("crash made up by the test")
        return whole(first, *others)

    monkeypatch.setattr(refresh, step, crash)
    with pytest.raises(Exception, match="crash made up by the test"):
        lake.refresh()
    monkeypatch.undo()
    again = Lakehouse(spark, lake.ws)
    again.refresh()
    assert_same_tables(again, LakehouseModel(landing))
    written = again.refresh_log().groupBy("table_name").sum("rows_written").collect()
    assert {r[0]: r[1] for r in written if r[0] in TABLE_NAMES} == {
        t: n for t, n in counts(again).items() if t.split("_")[0] in ("bronze", "silver", "quarantine")
    }


def test_stopped_refresh_goes_on(spark, lake):
    landing = seed.landing_tables(spark)
    runs.land_files(landing, lake.ws.landing_root)
    runs.stop_part_way(lake, 0.5)
    lake.refresh()
    assert_same_tables(lake, LakehouseModel(landing))


def test_landing_files_are_byte_exact_and_never_rewritten(spark, tmp_path):
    landing = seed.landing_tables(spark, batches=(1,))
    first = sorted(land_json_batches(landing, str(tmp_path)).collect())
    again = sorted(land_json_batches(landing, str(tmp_path)).collect())
    assert first == again
    path = tmp_path / "landing/orders/dt=2026-03-03/orders_000.json"
    lines = [r[3] for r in seed.landing_rows("orders", seed.SEED["orders"], (1,))]
    assert path.read_bytes() == "".join(line + "\n" for line in lines).encode("utf-8")
    row = [r for r in first if r["file_path"].startswith("landing/orders/")][0]
    assert row["bytes"] == os.path.getsize(path) and row["line_count"] == len(lines)


def test_unfinished_landing_files_are_not_read(spark):
    ws = Workspace.create(spark)
    land_json_batches(seed.landing_tables(spark, batches=(1,)), ws.landing_root)
    folder = f"{ws.landing_dir('orders')}/dt=2026-03-03".removeprefix("file:")
    with open(f"{folder}/_orders_000.json.0a1b", "w") as left_over:
        left_over.write('{"order_id":"N-1"')
    lake = Lakehouse(spark, ws)
    lake.refresh()
    assert lake.read("bronze_orders").count() == 3


def test_full_rebuild_replaces_the_lakehouse_and_its_progress(spark, tmp_path):
    for entity, table in seed.landing_tables(spark, batches=(1, 2)).items():
        table.write.parquet(f"{tmp_path}/landing_{entity}.parquet")
    old = runs.refreshed_lakehouse(spark, str(tmp_path))
    got = {r["table_name"]: r["row_count"] for r in runs.full_rebuild(spark, str(tmp_path)).collect()}
    lake = runs.refreshed_lakehouse(spark, str(tmp_path))
    assert lake is not old and lake.ws.table_dir("x") != old.ws.table_dir("x") and got == counts(old)
    assert all("generation-1" in path for path in spark.table(f"{lake.ws.database}.silver_orders").inputFiles())
    for entity, table in seed.landing_tables(spark, batches=(3,)).items():
        table.write.mode("append").parquet(f"{tmp_path}/landing_{entity}.parquet")
    lake = runs.refreshed_lakehouse(spark, str(tmp_path))
    assert_same_tables(lake, LakehouseModel(seed.landing_tables(spark)))
    last = lake.refresh_log("bronze_orders").orderBy("batch_id").collect()[-1]
    assert last["batch_id"] == 1 and last["input_rows"] == 1  # only the third day's order was read


def files(lake, name):
    return set(lake.stored(name).inputFiles())


def test_compaction_keeps_rows_and_progress(spark, lake, monkeypatch):
    landing = seed.landing_tables(spark)
    runs.land_until(landing, lake.ws, "2026-03-04")
    lake.refresh()
    runs.land_until(landing, lake.ws, "2026-04-07")
    lake.refresh()
    whole = {name: sorted(map(repr, lake.stored(name).collect())) for name in ("bronze_orders", "silver_orders", "quarantine_orders")}
    old = files(lake, "bronze_orders")

    def crash(rows, path):
        raise RuntimeError("crash made up by the test")

    monkeypatch.setattr(refresh, "write_folder_once", crash)
    with pytest.raises(RuntimeError, match="crash made up by the test"):
        lake.compact()
    monkeypatch.undo()
    assert files(lake, "bronze_orders") == old
    first = {r["table_name"]: r for r in lake.compact().collect()}
    assert first["bronze_orders"]["files_before"] > 1 and {r["files_after"] for r in first.values()} == {1}
    assert {t: r["row_count"] for t, r in first.items() if t in TABLE_NAMES} == {
        t: n for t, n in counts(lake).items() if t in first
    }
    for name, before in whole.items():
        assert sorted(map(repr, lake.stored(name).collect())) == before
        assert sorted(map(repr, spark.table(f"{lake.ws.database}.{name}").collect())) == rows_with_times(lake, name)
    assert not any(os.path.exists(path.removeprefix("file://")) for path in old)
    kept = files(lake, "bronze_orders")
    assert all(r["files_before"] == r["files_after"] == 1 for r in lake.compact().collect()) and files(lake, "bronze_orders") == kept
    # A new object finds the rewritten tables, and reads only what has landed since.
    runs.land_until(landing, lake.ws, "2026-05-03")
    again = Lakehouse(spark, lake.ws)
    again.refresh()
    assert_same_tables(again, LakehouseModel(landing))
    assert again.refresh_log("bronze_orders").orderBy("batch_id").collect()[-1]["input_rows"] == 1
    assert kept < files(again, "bronze_orders")


def rows_with_times(lake, name):
    return sorted(map(repr, lake.read(name).collect()))


def test_orders_complete_once_over_refreshes_and_changes_lead_to_the_new_tables(spark, lake):
    item = lambda line, order, price: seed.SEED["order_items"][1][0] | {"order_item_id": line, "order_id": order, "unit_price": price, "line_total": price}
    # N-1 lacks a line until the second day, the line of N-5 is early, and N-1 gets one more line at last.
    lines = {1: [item("L-1", "N-1", 24.0), item("L-6", "N-5", 80.25)], 2: [item("L-2", "N-1", 80.25)], 3: [item("L-9", "N-1", 1.0)]}
    landing = seed.landing_tables(spark, data=seed.SEED | {"order_items": lines})
    runs.land_until(landing, lake.ws, "2026-03-04")
    lake.refresh()
    assert lake.read("completed_orders").count() == 0
    keys = {"dim_customer": "customer_id", "dim_product_versioned": "product_id", "fact_orders": "order_id"}
    by_key = lambda name, table: {r[keys[name]]: tuple(r[c] for c in table.columns) for r in lake.read(name).collect()}
    then = {name: by_key(name, lake.read(name)) for name in keys}
    runs.land_until(landing, lake.ws, "2026-04-07")
    lake.refresh()
    lake.compact()
    runs.land_until(landing, lake.ws, "2026-05-03")
    lake.refresh()
    found = {r["order_id"]: (r["first_seen_at"].month, r["completed_at"].month, r["line_count"]) for r in lake.read("completed_orders").collect()}
    assert found == {"N-1": (3, 4, 2), "N-5": (3, 5, 1)} and lake.read("completed_orders").count() == 2

    feed = {(r["table_name"], r["record_key"]): (r["change"], r["changed_columns"]) for r in lake.publish_changes("2026-03-04T02:00:00Z").collect()}
    assert feed["dim_customer", "K-1"] == ("update", "city,state,updated_at") and feed["fact_orders", "N-5"] == ("insert", None)
    assert ("fact_orders", "N-1") not in feed  # the move changed neither name nor region
    for name, old in then.items():
        now = lake.read(name)
        assert old | {r[keys[name]]: tuple(r[c] for c in now.columns) for r in lake.read(f"changed_{name}").collect()} == by_key(name, now)


def test_merged_customer_dimension_equals_rebuilt_one(spark):
    lake = Lakehouse(spark, Workspace.create(spark), merge_customer_dimension=True)
    landing = seed.landing_tables(spark)
    runs.refresh_daily(lake, landing, daily=None)
    assert rows(lake.read("dim_customer_merged")) == rows(LakehouseModel(landing).dim_customer)


def test_old_versions_are_removed(spark, lake):
    runs.land_files(seed.landing_tables(spark), lake.ws.landing_root)
    lake.refresh()
    for _ in range(3):
        lake.rebuild_gold()
    folder = Path(lake.ws.table_dir("gold_daily_sales").removeprefix("file:"))
    assert len(list(folder.glob("v*"))) == 2 and lake.read("gold_daily_sales").count() == 3
