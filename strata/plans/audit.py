"""Audits of the feeds and the layers: malformed lines, schema drift, duplicates,
quarantine reasons, dangling references and row balances between layers.

Each audit is one aggregation or anti-join over the lakehouse tables, so it
runs distributed and never collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.records import JSON_OBJECT_FLAG, RESCUED_KEYS, decode_json_lines, is_blank_line, json_object_map
from strata.functions.values import (
    line_amount,
    money,
    normalize_flag,
    trim_spaces,
    utc_date,
)
from strata.operators.dedup import first_per_key
from strata.operators.rules import VALIDATION_ERROR, valid_rows
from strata.plans import silver
from strata.plans.gold import SUM_TYPE
from strata.sources.landing import ARRIVAL
from strata.sources.schemas import ENTITIES, FEEDS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long_to_wide(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """(entity, metric, value) rows to one row per entity, one column per metric."""
    return rows.groupBy("entity").pivot("metric", list(metrics)).agg(F.first("value"))


def _metrics(df: DataFrame, entity: str, aggs: dict[str, Column]) -> DataFrame:
    """One aggregate pass giving (entity, metric, value) rows."""
    agg = df.agg(*[a.cast("bigint").alias(name) for name, a in aggs.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in aggs])
    return agg.select(F.lit(entity).alias("entity"), F.explode(pairs).alias("m")).select(
        "entity", "m.metric", "m.value"
    )


# --- landing lines -----------------------------------------------------------

def malformed_landing_lines(landing: dict[str, DataFrame]) -> DataFrame:
    """Landing lines that are neither blank nor a single JSON object."""
    frames = []
    for entity in ENTITIES:
        line = F.col("raw_line")
        frames.append(
            landing[entity]
            .filter(~is_blank_line(line) & json_object_map(line, "string").isNull())
            .select(F.lit(entity).alias("entity"), "file_path", "line_no", "landed_at", "raw_line")
        )
    return _union(frames)


def line_flags(landing: DataFrame, entity: str) -> DataFrame:
    """Every landing line with blank, malformed and rescued flags."""
    decoded = decode_json_lines(landing, FEEDS[entity].fields)
    blank = is_blank_line(F.col("raw_line"))
    return decoded.select(
        F.lit(entity).alias("entity"),
        "file_path",
        "landed_at",
        blank.alias("is_blank"),
        (~blank & ~F.col(JSON_OBJECT_FLAG)).alias("is_malformed"),
        (F.col(JSON_OBJECT_FLAG) & (F.size(RESCUED_KEYS) > 0)).alias("is_rescued"),
    )


def source_file_audit(landing: dict[str, DataFrame]) -> DataFrame:
    """Per landing file: lines, blank and malformed lines, rescued records."""
    frames = [
        line_flags(landing[e], e)
        .groupBy("entity", "file_path")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_if("is_blank").alias("blank_lines"),
            F.count_if("is_malformed").alias("malformed_lines"),
            F.count_if("is_rescued").alias("rescued_records"),
        )
        for e in ENTITIES
    ]
    return _union(frames)


def rescued_field_profile(bronze_full: dict[str, DataFrame]) -> DataFrame:
    """Per feed and field: bronze records whose value of that field was rescued."""
    frames = []
    for entity in ENTITIES:
        declared = F.array(*[F.lit(n) for n in FEEDS[entity].names])
        rows = bronze_full[entity].filter(F.col(JSON_OBJECT_FLAG)).select(
            F.explode(RESCUED_KEYS).alias("field")
        )
        frames.append(
            rows.groupBy("field")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(
                F.lit(entity).alias("entity"),
                "field",
                F.when(F.array_contains(declared, F.col("field")), F.lit("ill_typed"))
                .otherwise(F.lit("undeclared"))
                .alias("kind"),
                "record_count",
            )
        )
    return _union(frames)


def active_flag_values(landing_products: DataFrame) -> DataFrame:
    """Each distinct raw ``active`` value and how the flag normaliser reads it."""
    fields = json_object_map(F.col("raw_line"), "string")
    objects = landing_products.select(fields.alias("m")).filter(F.col("m").isNotNull())
    raw = objects.select(F.try_element_at("m", F.lit("active")).alias("raw_value"))
    return raw.groupBy("raw_value").agg(F.count(F.lit(1)).alias("line_count")).select(
        "raw_value", normalize_flag("raw_value").alias("normalized"), "line_count"
    )


# --- bronze records ----------------------------------------------------------

def duplicate_key_groups(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per feed: raw key values held by more than one record, and those records."""
    frames = []
    for entity in ENTITIES:
        key = FEEDS[entity].key
        counts = bronze[entity].filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("n")
        )
        frames.append(
            counts.filter(F.col("n") > 1).agg(
                F.lit(entity).alias("entity"),
                F.lit(key).alias("key_column"),
                F.count(F.lit(1)).alias("duplicate_groups"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            )
        )
    return _union(frames)


def order_validity(bronze_orders: DataFrame) -> DataFrame:
    """The plain order validity rule applied to every raw order."""
    valid = (
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.upper(F.col("status")).isin(*silver.ORDER_STATUSES)
        & F.col("order_total").isNotNull()
        & (F.col("order_total") >= 0)
    )
    return bronze_orders.select(
        "order_id", "customer_id", "status", "order_total",
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def line_total_check(bronze_order_items: DataFrame, strict: bool = False) -> DataFrame:
    """Recompute each raw line total as quantity times unit price and
    compare it with the sent total; with ``strict`` a bad line fails the job."""
    computed = line_amount("quantity", "unit_price")
    if strict:
        bad = (
            F.col("quantity").isNull()
            | (F.col("quantity") <= 0)
            | F.col("unit_price").isNull()
            | (F.col("unit_price") < 0)
        )
        computed = F.when(
            bad,
            F.raise_error(F.concat(F.lit("invalid quantity or unit price on line "), F.coalesce("order_item_id", F.lit("?")))),
        ).otherwise(computed)
    return bronze_order_items.select(
        "order_item_id", "quantity", "unit_price", "line_total",
        computed.cast("decimal(18,2)").alias("computed_line_total"),
    ).withColumn("matches", F.col("computed_line_total") == money("line_total"))


def duplicate_order_events(bronze_orders_full: DataFrame) -> DataFrame:
    """Order ids sent more than once, with their files, statuses and landing times.

    An id has few files and statuses, so each is counted as a set: distinct counts
    would hold every record three times over in a task's memory.
    """
    rows = bronze_orders_full.select(
        trim_spaces("order_id").alias("order_id"),
        "_source_file",
        F.upper(trim_spaces("status")).alias("status"),
        F.col(f"{ARRIVAL}.landed_at").alias("landed_at"),
    ).filter(F.col("order_id").isNotNull() & (F.length("order_id") > 0))
    grouped = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.size(F.collect_set("_source_file")).cast("bigint").alias("file_count"),
        F.size(F.collect_set("status")).cast("bigint").alias("status_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return grouped.filter(F.col("record_count") > 1)


# --- silver and quarantine ---------------------------------------------------

def order_status_conflicts(labelled_orders: DataFrame) -> DataFrame:
    """Valid orders whose records carry different statuses: the kept (first)
    status, the latest one, and how many records and statuses there were."""
    grouped = valid_rows(labelled_orders).groupBy("order_id").agg(
        F.min_by("status", ARRIVAL).alias("kept_status"),
        F.max_by("status", ARRIVAL).alias("latest_status"),
        F.count(F.lit(1)).alias("record_count"),
        F.countDistinct("status").alias("status_count"),
    )
    return grouped.filter(F.col("status_count") > 1)


def late_arrivals(labelled_orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Silver orders whose file landed more than ``min_days`` after the order day."""
    kept = first_per_key(valid_rows(labelled_orders), ["order_id"])
    landed = F.col(f"{ARRIVAL}.landed_at")
    out = kept.select(
        "order_id",
        "order_date",
        landed.alias("landed_at"),
        F.datediff(utc_date(landed), F.col("order_date")).alias("days_late"),
    )
    return out.filter(F.col("order_date").isNotNull() & (F.col("days_late") > min_days))


def quarantine_summary(quarantines: dict[str, DataFrame]) -> DataFrame:
    """Quarantined records and source files per entity and rejection reason."""
    frames = [
        q.groupBy(VALIDATION_ERROR)
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.countDistinct("_source_file").alias("file_count"),
        )
        .select(
            F.lit(entity).alias("entity"),
            F.col(VALIDATION_ERROR).alias("validation_error"),
            "record_count",
            "file_count",
        )
        for entity, q in quarantines.items()
    ]
    return _union(frames)


def dangling_references(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Valid orders and lines whose customer, order or product is unknown."""
    orders_no_customer = silver_orders.join(
        dim_customer.select("customer_id"), "customer_id", "left_anti"
    ).select(
        F.lit("order_customer").alias("relation"),
        F.col("order_id").alias("child_id"),
        F.col("customer_id").alias("missing_key"),
    )
    items_no_order = silver_order_items.join(
        silver_orders.select("order_id"), "order_id", "left_anti"
    ).select(
        F.lit("item_order").alias("relation"),
        F.col("order_item_id").alias("child_id"),
        F.col("order_id").alias("missing_key"),
    )
    items_no_product = silver_order_items.join(
        dim_product.select("product_id"), "product_id", "left_anti"
    ).select(
        F.lit("item_product").alias("relation"),
        F.col("order_item_id").alias("child_id"),
        F.col("product_id").alias("missing_key"),
    )
    return _union([orders_no_customer, items_no_order, items_no_product])


def order_header_line_reconciliation(silver_orders: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Valid orders whose header total differs from their valid lines' sum, or
    that have no lines. Lines are summed per order before the join."""
    lines = silver_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(SUM_TYPE).alias("lines_total"),
    )
    joined = silver_orders.select("order_id", "order_total").join(lines, "order_id", "left")
    out = joined.select(
        "order_id",
        "order_total",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        "lines_total",
        (F.col("order_total") - F.col("lines_total")).cast(SUM_TYPE).alias("difference"),
    )
    return out.filter(F.col("lines_total").isNull() | (F.col("order_total") != F.col("lines_total")))


# --- rule metrics and layer balance ------------------------------------------

def logged_expectations(refresh_log: DataFrame) -> DataFrame:
    """Per entity and rule, over all refreshes: rows that reached the rule and rows
    failing it first; for products also the ``valid_product`` expectation on rule-passing rows."""
    rules = [
        *[("customers", rule) for rule in silver.CUSTOMER_RULES],
        *[("products", rule) for rule in (*silver.PRODUCT_RULES, silver.VALID_PRODUCT.name)],
        *[("orders", rule) for rule in silver.ORDER_RULES],
    ]
    every = refresh_log.sparkSession.createDataFrame(rules, "entity string, rule string")
    counted = (
        refresh_log.select(F.regexp_extract("table_name", "^silver_(.*)$", 1).alias("entity"), F.inline("rules"))
        .groupBy("entity", "rule")
        .agg(F.sum("evaluated").alias("evaluated"), F.sum("failed").alias("failed"))
    )
    return every.join(counted, ["entity", "rule"], "left").fillna(0, ["evaluated", "failed"])


BALANCE_METRICS = (
    "landing_lines",
    "blank_lines",
    "bronze_rows",
    "rejected_rows",
    "valid_rows",
    "silver_rows",
)


def layer_row_balance(
    landing: dict[str, DataFrame], labelled: dict[str, DataFrame], silver_tables: dict[str, DataFrame]
) -> DataFrame:
    """Row counts per layer and entity, with the duplicates dedup removed.

    ``labelled`` are the stored bronze rows with their first failing rule, and
    ``silver_tables`` the stored silver tables, so a record that went missing
    between two layers shows.
    """
    frames = []
    for entity in ENTITIES:
        rejected = F.col(VALIDATION_ERROR).isNotNull()
        if entity == "products":
            rejected = rejected | ~silver.VALID_PRODUCT.holds()
        lines = {
            "landing_lines": F.count(F.lit(1)),
            "blank_lines": F.count_if(is_blank_line(F.col("raw_line"))),
        }
        checked = {
            "bronze_rows": F.count(F.lit(1)),
            "rejected_rows": F.count_if(rejected),
            "valid_rows": F.count_if(~rejected),
        }
        frames.append(_metrics(landing[entity], entity, lines))
        frames.append(_metrics(labelled[entity], entity, checked))
        frames.append(_metrics(silver_tables[entity], entity, {"silver_rows": F.count(F.lit(1))}))
    wide = _long_to_wide(_union(frames), BALANCE_METRICS)
    return wide.select(
        "entity",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in BALANCE_METRICS],
        (F.col("valid_rows") - F.col("silver_rows")).cast("bigint").alias("duplicates_dropped"),
    )


def refresh_metrics(refresh_log: DataFrame) -> DataFrame:
    """Every micro-batch's monitoring figures, from the stored log of the refreshes.

    A row per table, micro-batch and validation rule (null for tables without
    rules): rows read and written, rows that the rule rejected, and for silver
    tables the valid rows dropped because their key was stored already.
    """
    rejected = F.aggregate("rules", F.lit(0).cast("bigint"), lambda total, r: total + r["failed"])
    dropped = F.when(F.size("rules") > 0, F.col("input_rows") - rejected - F.col("rows_written"))
    return refresh_log.select(
        "table_name", "batch_id", "logged_at", "duration_ms",
        F.array_min("dates.landing_date").alias("first_date"),
        F.array_max("dates.landing_date").alias("last_date"),
        F.col("input_rows").alias("rows_read"),
        "rows_written",
        dropped.alias("duplicates_dropped"),
        F.explode_outer("rules").alias("rule"),
    ).select(
        "table_name", "batch_id", "first_date", "last_date", "logged_at", "duration_ms",
        "rows_read", "rows_written", "duplicates_dropped",
        F.col("rule.rule").alias("rule"),
        F.col("rule.failed").alias("rows_rejected"),
    )
