"""Incremental refresh of the lakehouse with Structured Streaming.

Every bronze, silver and quarantine table has a streaming query of its own with
its own checkpoint, which runs with ``trigger(availableNow=True)``:

1. **bronze** queries follow the lists of landed files, read those files and
   decode their lines under the feed's schema;
2. **silver** and **quarantine** queries follow the log of the bronze table and
   read the rows of its new micro-batches. Silver rows are reduced to the first
   row per key in arrival order, then anti-joined (NULL-safe) against the keys
   already stored, so a later record of a key never replaces the first;
3. **repaired** queries follow the log of a quarantine table and keep the rejected
   records that pass all rules once an amount sent as text is read as a number;
4. the **completed** query follows the logs of silver orders and order lines and
   appends each order once, as soon as its lines sum up to its total. Orders and
   lines that still wait for others do so in their silver tables.

A micro-batch is published as one folder named by its number, and then entered
in the table's refresh log. A micro-batch that runs again after a stop finds its
folder or its log entry and repeats neither, so each record and each logged count
is there exactly once.

Micro-batches leave many small files. :meth:`Lakehouse.compact` writes a table's rows
into few files in a new folder, which takes the old one's place when it is complete.

Gold tables are pure functions of silver and are rebuilt from it into new version
folders, so late records restate their days.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import math
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.values import utc_date
from strata.operators.dedup import first_per_key, latest_per_key
from strata.operators.rules import VALIDATION_ERROR, rejected_rows, rule_counts
from strata.plans import changes, gold, history, insights, silver
from strata.plans.bronze import bronze_columns, decode_feed_lines
from strata.session import ensure_utc
from strata.sources.files import ARRIVALS_SCHEMA, arrival_of_landed_line, read_landed_lines
from strata.sources.hadoop import exists, folder_bytes, make_dirs, remove_folder, write_folder_once, write_text_once
from strata.sources.landing import ARRIVAL, ARRIVAL_TYPE
from strata.sources.schemas import ENTITIES, feed
from strata.streaming import tables
from strata.streaming.workspace import Workspace

_REFRESH_LOCK = threading.Lock()

# Size of the files that a compaction aims at.
COMPACT_FILE_BYTES = 256 * 1024 * 1024

LOG_SCHEMA = (
    "table_name string, batch_id bigint, folder string, input_rows bigint, rows_written bigint, "
    "duration_ms bigint, logged_at timestamp, "
    "dates array<struct<landing_date: date, input_rows: bigint, rows_written: bigint>>, "
    "rules array<struct<rule: string, evaluated: bigint, failed: bigint>>"
)

# Settings of a streaming query's private session, in which its micro-batches
# run: adaptive plans, and no Spark job for listing a few hundred folders.
_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def _utc_day(instant: dt.datetime) -> str:
    """The UTC date of an instant, which Python rows hold in the local time zone."""
    return str(instant.astimezone(dt.timezone.utc).date())


class RefreshInProgress(RuntimeError):
    """Another refresh of the same lakehouse is running in this process."""


class RefreshStopped(RuntimeError):
    """The refresh was asked to stop; the next one goes on from its saved progress."""


@dataclass(frozen=True)
class StreamTable:
    """A table that a streaming query appends to, and the feed it comes from."""

    name: str
    entity: str
    layer: str
    keys: tuple[str, ...] = ()


STREAM_TABLES = (
    *(StreamTable(f"bronze_{e}", e, "bronze") for e in ENTITIES),
    *(StreamTable(f"silver_{e}", e, "silver", silver.SILVER_KEYS[e]) for e in ENTITIES),
    StreamTable("silver_products_versioned", "products", "silver", silver.VERSIONED_PRODUCT_KEYS),
    *(StreamTable(f"quarantine_{e}", e, "quarantine") for e in ENTITIES if e in silver.QUARANTINE_COLUMNS),
    *(StreamTable(f"repaired_{e}", e, "repaired", silver.SILVER_KEYS[e]) for e in silver.REPAIRED_AMOUNTS),
    StreamTable("completed_orders", "orders", "completed", ("order_id",)),
)
MERGED_DIMENSION = StreamTable("dim_customer_merged", "customers", "merged", ("customer_id",))


# The layer whose log the tables of a layer follow.
_ORIGINS = {"silver": "bronze", "quarantine": "bronze", "merged": "silver", "repaired": "quarantine"}

# Completed orders follow two logs; the name is a pattern for both.
_ORDERS_AND_LINES = "{silver_orders,silver_order_items}"
COMPLETED_SCHEMA = "order_id string, first_seen_at timestamp, completed_at timestamp, line_count bigint"


def _rewritten(table_dir: str) -> str:
    """Where a rewritten table keeps the rows it started with; later micro-batches stand beside it."""
    return f"{table_dir}/rewritten"


class Lakehouse:
    """A lakehouse stored in a :class:`Workspace`, refreshed incrementally.

    A micro-batch takes one list of landed files, and its log entry counts the
    rows of each landing date in it. With ``merge_customer_dimension``, new
    customer versions are also merged into a stored dimension. ``keep_versions``
    is the number of versions of each gold table that stay on disk, the current
    one included.
    """

    def __init__(
        self,
        spark: SparkSession,
        ws: Workspace,
        merge_customer_dimension: bool = False,
        keep_versions: int = 2,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.ws = ws
        self.stream_tables = STREAM_TABLES + ((MERGED_DIMENSION,) if merge_customer_dimension else ())
        self.versions = tables.Versions(keep_versions)
        self._lock = threading.RLock()
        self._stop = threading.Event()
        self._batches = threading.Condition()
        self._running = self._published = 0
        self._rewrites: dict[str, int] = {}
        self._folders: dict[str, list[str]] = {}  # published by this object, by table
        tables.ensure_database(spark, ws.database)
        self._schemas = self._static_schemas()
        for e in ENTITIES:
            make_dirs(spark, ws.arrivals_dir(e))
        for table in self.stream_tables:
            make_dirs(spark, ws.table_dir(table.name))
            make_dirs(spark, ws.log_dir(table.name))

    # --- schemas and storage ----------------------------------------------
    def _static_schemas(self) -> dict:
        """Schemas of the streaming tables as stored; those of silver and quarantine
        tables are what the transformations make of an empty bronze table."""
        out = {}
        for e in ENTITIES:
            metadata = f"_rescued_data string, _source_file string, _ingested_at timestamp, {ARRIVAL} {ARRIVAL_TYPE}"
            bronze = self.spark.createDataFrame([], f"{feed(e).ddl}, {metadata}")
            labelled = silver.STANDARDIZERS[e](bronze)
            valid = silver.valid_for_silver(e, labelled)
            layers = {"bronze": lambda: bronze, "silver": lambda: valid, "merged": lambda: gold.dim_customer(valid)}
            layers["repaired"] = layers["silver"]
            layers["completed"] = lambda: self.spark.createDataFrame([], COMPLETED_SCHEMA)
            layers["quarantine"] = lambda: rejected_rows(labelled).select(*silver.QUARANTINE_COLUMNS[e], ARRIVAL)
            out |= {t.name: layers[t.layer]().schema for t in self.stream_tables if t.entity == e}
        return out

    def _table_dir(self, name: str) -> str:
        """The folder that holds a streaming table's rows since its last complete rewrite."""
        rewrites = self._rewrites.get(name, 0)
        while exists(self.spark, _rewritten(self.ws.table_dir(name, rewrites + 1))):
            rewrites += 1
        self._rewrites[name] = rewrites
        return self.ws.table_dir(name, rewrites)

    def stored(self, name: str, spark: SparkSession | None = None) -> DataFrame:
        """All stored rows of a streaming table, with their arrival position in ``_arrival``."""
        reader = (spark or self.spark).read.schema(self._schemas[name]).option("recursiveFileLookup", "true")
        return reader.parquet(self._table_dir(name))

    def read(self, name: str) -> DataFrame:
        """A lakehouse table as published."""
        if name == MERGED_DIMENSION.name:
            return self._merged_dimension(self.spark)
        if name in self._schemas:
            return self.stored(name).drop(ARRIVAL)
        return self.spark.table(f"`{self.ws.database}`.`{name}`")

    def _decode(self, lines: DataFrame, entity: str) -> DataFrame:
        f = feed(entity)
        decoded = decode_feed_lines(lines, f, source_file=F.col("file_path"), arrival=arrival_of_landed_line())
        return decoded.select(*bronze_columns(f), ARRIVAL)

    # --- micro-batches ------------------------------------------------------
    def _start(self, table: StreamTable) -> StreamingQuery:
        if table.layer == "bronze":
            source, schema = self.ws.arrivals_dir(table.entity), ARRIVALS_SCHEMA
        elif table.layer == "completed":
            source, schema = self.ws.log_dir(_ORDERS_AND_LINES), LOG_SCHEMA
        else:
            source, schema = self.ws.log_dir(f"{_ORIGINS[table.layer]}_{table.entity}"), LOG_SCHEMA
        # What landed of orders and lines since the last refresh is looked at together.
        entries = "1000" if table.layer == "completed" else "1"
        return (
            self.spark.readStream.schema(schema).option("maxFilesPerTrigger", entries).json(source)
            .writeStream.foreachBatch(lambda batch, batch_id: self._micro_batch(table, batch, batch_id))
            .option("checkpointLocation", self.ws.checkpoint(table.name))
            .queryName(f"{self.ws.database}.{table.name}")
            .trigger(availableNow=True)
            .start()
        )

    def _micro_batch(self, table: StreamTable, batch: DataFrame, batch_id: int) -> None:
        with self._batches:
            if self._stop.is_set():
                raise RefreshStopped(table.name)
            self._running += 1
        try:
            if self._run_batch(table, batch, batch_id):
                self._published += 1
        finally:
            with self._batches:
                self._running -= 1
                self._batches.notify_all()

    def _run_batch(self, table: StreamTable, batch: DataFrame, batch_id: int) -> bool:
        """Publish one micro-batch and log it; False if an earlier attempt had finished it."""
        started = time.monotonic()
        entry = f"{self.ws.log_dir(table.name)}/{batch_id:08d}.json"
        folder = f"{self._table_dir(table.name)}/{batch_id:08d}"
        spark = batch.sparkSession
        if exists(spark, entry):
            return False
        for key, value in _BATCH_CONF.items():
            spark.conf.set(key, value)
        sources = batch.collect()
        if not sources:
            return False
        rules: list[Row] = []
        if table.layer == "bronze":
            read = [(_utc_day(s["landed_at"]), s["line_count"]) for s in sources]
            files = [(s["file_path"], s["landed_at"]) for s in sources]
            rows = self._decode(read_landed_lines(spark, self.ws.landing_root, files), table.entity)
        else:
            read = [(str(d["landing_date"]), d["rows_written"]) for s in sources for d in s["dates"]]
            folders = [s["folder"] for s in sources]
            if table.layer != "completed":
                new = spark.read.schema(self._schemas[f"{_ORIGINS[table.layer]}_{table.entity}"]).parquet(*folders)
            if table.layer == "completed":
                rows = self._newly_completed(spark.read.schema("order_id string").parquet(*folders), spark)
            elif table.layer == "merged":
                rows = self._merged_with(new, batch_id)
            elif table.layer == "repaired":
                rows = self._first_of_new_keys(table, silver.repaired(table.entity, new), spark)
            else:
                labelled = silver.STANDARDIZERS[table.entity](new)
                rows = self._new_rows(table, labelled, spark)
                rules = self._count_rules(table, labelled)
        if write_folder_once(rows, folder):
            self._folders.setdefault(table.name, []).append(folder)
        written = self._written_by_date(spark.read.schema(self._schemas[table.name]).parquet(folder))
        dates: dict[str, list[int]] = {}
        for day, count in read:
            dates.setdefault(day, [0, written.get(day, 0)])[0] += count
        log = {
            "table_name": table.name,
            "batch_id": batch_id,
            "folder": folder,
            "input_rows": sum(count for _, count in read),
            "rows_written": sum(written.values()),
            "duration_ms": int((time.monotonic() - started) * 1000),
            "logged_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "dates": [{"landing_date": day, "input_rows": i, "rows_written": w} for day, (i, w) in sorted(dates.items())],
            "rules": [r.asDict() for r in rules],
        }
        return write_text_once(spark, entry, json.dumps(log))

    @staticmethod
    def _written_by_date(rows: DataFrame) -> dict[str, int]:
        """Rows of a micro-batch's folder by landing date; a merged table's have none."""
        day = utc_date(f"{ARRIVAL}.landed_at").cast("string") if ARRIVAL in rows.columns else F.lit("")
        return dict(rows.groupBy(day).count().collect())

    def _new_rows(self, table: StreamTable, labelled: DataFrame, spark: SparkSession) -> DataFrame:
        """Rows of labelled bronze ones that a quarantine or silver table takes."""
        if table.layer == "quarantine":
            return rejected_rows(labelled).select(*silver.QUARANTINE_COLUMNS[table.entity], ARRIVAL)
        return self._first_of_new_keys(table, silver.valid_for_silver(table.entity, labelled), spark)

    def _first_of_new_keys(self, table: StreamTable, valid: DataFrame, spark: SparkSession) -> DataFrame:
        """The first row of each key that the table doesn't hold yet."""
        firsts = first_per_key(valid, table.keys)
        stored = self.stored(table.name, spark).select(*[F.col(k).alias(f"_stored_{k}") for k in table.keys])
        same = [firsts[k].eqNullSafe(stored[f"_stored_{k}"]) for k in table.keys]
        return firsts.join(stored, same, "left_anti").select(*self._schemas[table.name].names)

    def _newly_completed(self, touched: DataFrame, spark: SparkSession) -> DataFrame:
        """Those of the orders with new rows that are complete and weren't before."""
        open_orders = touched.distinct().join(self.stored("completed_orders", spark), "order_id", "left_anti")
        stored = [self.stored(name, spark) for name in ("silver_orders", "silver_order_items")]
        return insights.order_completion(*[rows.join(open_orders, "order_id", "left_semi") for rows in stored])

    def _count_rules(self, table: StreamTable, labelled: DataFrame) -> list[Row]:
        """Rows reaching and first failing each rule of a feed, logged with its main silver table."""
        if table.name != f"silver_{table.entity}":
            return []
        counts = rule_counts(labelled, silver.RULES[table.entity], table.entity)
        if table.entity == "products":
            passed = labelled.filter(F.col(VALIDATION_ERROR).isNull())
            counts = counts.unionByName(
                passed.agg(
                    F.lit(table.entity).alias("entity"),
                    F.lit(silver.VALID_PRODUCT.name).alias("rule"),
                    F.count(F.lit(1)).alias("evaluated"),
                    F.count_if(~silver.VALID_PRODUCT.holds()).alias("failed"),
                )
            )
        return counts.select("rule", "evaluated", "failed").collect()

    # --- merged customer dimension -------------------------------------------
    def _merged_dimension(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The dimension as its last micro-batch (before the given one) left it."""
        log = self.refresh_log(MERGED_DIMENSION.name, spark)
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        last = log.orderBy(F.col("batch_id").desc()).select("folder").first()
        if last is None:
            return spark.createDataFrame([], self._schemas[MERGED_DIMENSION.name])
        return spark.read.schema(self._schemas[MERGED_DIMENSION.name]).parquet(last["folder"])

    def _merged_with(self, new_versions: DataFrame, batch_id: int) -> DataFrame:
        """The stored dimension with new customer versions merged in: a version
        replaces the stored row only when it is later (NULL is oldest)."""
        stored = self._merged_dimension(new_versions.sparkSession, batch_id).withColumn("_stored", F.lit(1))
        candidates = gold.dim_customer(new_versions).withColumn("_stored", F.lit(0))
        merged = latest_per_key(stored.unionByName(candidates), ["customer_id"], "updated_at", tie_break=["_stored"])
        return merged.select(*gold.DIM_CUSTOMER_COLUMNS)

    # --- refresh -----------------------------------------------------------
    def _run(self, layers: Sequence[str]) -> None:
        chosen = [t for t in self.stream_tables if t.layer in layers]
        if not chosen:
            return
        with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
            queries = list(pool.map(self._start, chosen))
        errors = []
        for q in queries:
            try:
                while not q.awaitTermination(1):
                    if self._stop.is_set():
                        q.stop()
            except Exception as exc:
                errors.append(exc)
        if self._stop.is_set():
            with self._batches:
                self._batches.wait_for(lambda: not self._running)
            raise RefreshStopped(self.ws.root)
        if errors:
            raise errors[0]

    def refresh(self, rebuild_gold: bool = True) -> bool:
        """Process all landed files not seen before, then rebuild gold; whether
        anything was new.

        Only one refresh of a lakehouse runs at a time in a process; starting
        a second raises :class:`RefreshInProgress`.
        """
        if not self._lock.acquire(blocking=False):
            raise RefreshInProgress(self.ws.root)
        try:
            self._stop.clear()
            before = self._published
            for layers in (("bronze",), ("silver", "quarantine"), ("merged", "repaired", "completed")):
                self._run(layers)
            changed = self._published > before
            for table in self.stream_tables:
                if table.layer != "merged":
                    self._register(table.name)
            if rebuild_gold and (changed or not self._gold_present()):
                self.rebuild_gold()
            return changed
        finally:
            self._lock.release()

    def _register(self, name: str) -> None:
        tables.register_table(self.spark, self.ws, self.read(name), name, self._table_dir(name))

    def compact(self, file_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
        """Rewrite each streaming table that has more files than its size needs; row and
        file counts of every table.

        Refreshes first, so that no micro-batch is still to be read from its own
        folder. A table changes place in one step: until its new folder is complete,
        readers and later refreshes use the old one. Replaced files that this object
        wrote are then removed, so DataFrames read before must be read again; those
        of earlier runs stay on disk, unread. Logs and progress don't change. Every
        table is written without a shuffle.
        """
        if not self._lock.acquire(blocking=False):
            raise RefreshInProgress(self.ws.root)
        try:
            self.refresh()
            names = [t.name for t in self.stream_tables if t.layer != "merged"]
            with ThreadPoolExecutor(max_workers=4) as pool:
                counts = list(pool.map(lambda name: self._compact_table(name, file_bytes), names))
            return self.spark.createDataFrame(
                counts, "table_name string, row_count bigint, files_before bigint, files_after bigint"
            )
        finally:
            self._lock.release()

    def _compact_table(self, name: str, file_bytes: int) -> tuple[str, int, int, int]:
        rows = self.stored(name)
        before = len(rows.inputFiles())
        needed = max(1, math.ceil(folder_bytes(self.spark, self._table_dir(name)) / file_bytes))
        if needed < before:
            folder = _rewritten(self.ws.table_dir(name, self._rewrites[name] + 1))
            write_folder_once(rows.coalesce(needed), folder)
            self._register(name)
            replaced, self._folders[name] = self._folders.get(name, []), [folder]
            for old in replaced:
                remove_folder(self.spark, old)
        now = self.stored(name)
        return name, now.count(), before, len(now.inputFiles())

    def stop(self) -> None:
        """Ask a running refresh to stop now, wherever it is. It then raises
        :class:`RefreshStopped`; the next refresh goes on from the saved progress."""
        self._stop.set()

    def _gold_present(self) -> bool:
        return all(self.spark.catalog.tableExists(f"{self.ws.database}.{t}") for t in tables.GOLD_TABLES)

    def rebuild_gold(self) -> None:
        """Recompute dimensions, facts and KPI tables from silver.

        Tables of one dependency level (dimensions, then facts, then KPIs) are
        written concurrently, so their stages share the cluster.
        """
        s_customers = self.read("silver_customers")
        s_products = self.read("silver_products")
        s_orders = self.read("silver_orders")
        s_items = self.read("silver_order_items")
        self._publish_level(
            {
                "dim_customer": lambda: gold.dim_customer(s_customers),
                "dim_product": lambda: gold.dim_product(s_products),
                "dim_product_versioned": lambda: gold.dim_product(self.read("silver_products_versioned")),
                "customer_history_scd2": lambda: history.customer_history_scd2(s_customers),
            }
        )
        dim_c, dim_p = self.read("dim_customer"), self.read("dim_product")
        self._publish_level(
            {
                "fact_orders": lambda: gold.fact_orders(s_orders, dim_c),
                "fact_order_items": lambda: gold.fact_order_items(s_items, dim_p, s_orders),
            }
        )
        f_orders, f_items = self.read("fact_orders"), self.read("fact_order_items")
        self._publish_level(
            {
                "gold_daily_sales": lambda: gold.gold_daily_sales(f_orders),
                "gold_customer_metrics": lambda: gold.gold_customer_metrics(f_orders, dim_c),
                "gold_product_performance": lambda: gold.gold_product_performance(f_items),
            }
        )

    def _publish_level(self, builders: dict[str, Callable[[], DataFrame]]) -> None:
        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            futures = [
                pool.submit(tables.publish_version, self.spark, self.ws, build(), name, self.versions)
                for name, build in builders.items()
            ]
            for f in futures:
                f.result()

    def publish_changes(self, since: str) -> DataFrame:
        """Store the full rows that are new or changed since an instant, one table for each
        delivered one; table, key and changed columns of them all.

        Written over the rows of that time by key, they give the current tables.
        """
        customers, orders = self.stored("silver_customers"), self.stored("silver_orders")
        self._publish_level(
            {
                "changed_dim_customer": lambda: changes.dim_customer_changes(customers, since),
                "changed_dim_product_versioned": lambda: changes.dim_product_changes(
                    self.stored("silver_products_versioned"), since
                ),
                "changed_fact_orders": lambda: changes.fact_orders_changes(orders, customers, since),
            }
        )
        found = [
            self.read(f"changed_{name}").select(
                F.lit(name).alias("table_name"), F.col(key).alias("record_key"), "change", "changed_columns"
            )
            for name, key in changes.DELIVERED_KEYS.items()
        ]
        return functools.reduce(DataFrame.unionByName, found)

    # --- reporting -----------------------------------------------------------
    def refresh_log(self, table: str | None = None, spark: SparkSession | None = None) -> DataFrame:
        """One row per micro-batch so far, of one streaming table or of all."""
        folders = [self.ws.log_dir(table)] if table else [self.ws.log_dir(t.name) for t in self.stream_tables]
        return (spark or self.spark).read.schema(LOG_SCHEMA).json(folders)

    def row_counts(self) -> DataFrame:
        """One row per lakehouse table with its current row count."""
        frames = [
            self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in tables.TABLE_NAMES
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def refresh_lock() -> threading.Lock:
    """Process-wide lock serializing jobs that land files and refresh."""
    return _REFRESH_LOCK
