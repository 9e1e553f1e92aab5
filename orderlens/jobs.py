"""Runnable jobs: one function per report or pipeline, taking (spark, source).

``source`` is the folder holding the shop's stored tables (one
``<table>.parquet`` each).  Jobs that persist results write under the
session's shared ``spark.checkpoint.dir`` (see ``orderlens.session``) and
return what they wrote, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.model import SHOP_TABLES, read_shop_tables, read_table
from orderlens.plans import approx, audits, blocks, customers, sales
from orderlens.session import job_folder

_log = logging.getLogger(__name__)


def _t(spark: SparkSession, source: str):
    return read_shop_tables(spark, source)


def _write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- classic reports -------------------------------------------------------


def top_products(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_products(_t(spark, source))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_revenue(_t(spark, source))


def country_segment_revenue(spark: SparkSession, source: str) -> DataFrame:
    return sales.country_segment_revenue(_t(spark, source))


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_customers(_t(spark, source))


def category_profit(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_profit(_t(spark, source))


def category_return_rates(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_return_rates(_t(spark, source))


def top_customers_per_country(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_customers_per_country(_t(spark, source))


def loyalty_distribution(spark: SparkSession, source: str) -> DataFrame:
    return customers.loyalty_distribution(_t(spark, source))


def top_customers_brief(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_customers_brief(_t(spark, source))


def category_profit_brief(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_profit_brief(_t(spark, source))


def category_return_rates_brief(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_return_rates_brief(_t(spark, source))


def top_customers_per_country_raw(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_customers_per_country_raw(_t(spark, source))


# ---- chart data and summary -----------------------------------------------


def revenue_series(spark: SparkSession, source: str) -> DataFrame:
    return sales.revenue_series(_t(spark, source))


def revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    return sales.revenue_by_category(_t(spark, source))


def revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    return sales.revenue_by_country(_t(spark, source))


def loyalty_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.loyalty_profile(_t(spark, source))


def key_findings(spark: SparkSession, source: str) -> DataFrame:
    return customers.key_findings(_t(spark, source))


# ---- further breakdowns ----------------------------------------------------


def monthly_category_revenue(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_category_revenue(_t(spark, source))


def monthly_country_revenue(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_country_revenue(_t(spark, source))


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_products_per_category(_t(spark, source))


def product_return_rates(spark: SparkSession, source: str) -> DataFrame:
    return sales.product_return_rates(_t(spark, source))


def country_return_rates(spark: SparkSession, source: str) -> DataFrame:
    return customers.country_return_rates(_t(spark, source))


def monthly_status_mix(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_status_mix(read_table(spark, source, "shop_orders"))


def segment_loyalty_mix(spark: SparkSession, source: str) -> DataFrame:
    return customers.segment_loyalty_mix(_t(spark, source))


def category_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_revenue_share(_t(spark, source))


def monthly_order_value(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_order_value(_t(spark, source))


def signup_cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    return customers.signup_cohort_revenue(_t(spark, source))


def order_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.order_cohort_retention(read_table(spark, source, "shop_orders"))


def discount_by_category(spark: SparkSession, source: str) -> DataFrame:
    return sales.discount_by_category(_t(spark, source))


def customer_value_rank(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_value_rank(_t(spark, source))


def lapsed_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.lapsed_customers(_t(spark, source))


def product_pairs(spark: SparkSession, source: str) -> DataFrame:
    return approx.product_pairs(_t(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import cube

    return cube.sales_cube(_t(spark, source))


def purchase_sequences(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import buying

    return buying.purchase_sequences(_t(spark, source))


def revenue_level_shifts(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import shifts

    return shifts.revenue_level_shifts(_t(spark, source))


# ---- approximate -----------------------------------------------------------


def approx_monthly_buyers(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_monthly_buyers(_t(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_t(spark, source))


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_top_products(_t(spark, source))


def buyer_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Stores the buyers' summaries per category and month, and answers from the stored ones."""
    from orderlens.plans import buying

    path = f"{job_folder(spark, 'buyer_overlap', source)}/buyer_summaries"
    return buying.buyer_overlap(_write_and_read(buying.buyer_summaries(_t(spark, source)), path))


# ---- audits and fact tables -----------------------------------------------


def orders_without_lines(spark: SparkSession, source: str) -> DataFrame:
    return audits.orders_without_lines(_t(spark, source))


def conflicting_customer_records(spark: SparkSession, source: str) -> DataFrame:
    return audits.conflicting_customer_records(read_table(spark, source, "customers"))


def status_domain_audit(spark: SparkSession, source: str) -> DataFrame:
    return audits.status_domain_audit(read_table(spark, source, "shop_orders"))


def orders_before_signup(spark: SparkSession, source: str) -> DataFrame:
    return audits.orders_before_signup(_t(spark, source))


def line_anomaly_audit(spark: SparkSession, source: str) -> DataFrame:
    return audits.line_anomaly_audit(_t(spark, source))


def customer_stats(spark: SparkSession, source: str) -> DataFrame:
    """Writes the per-customer table and returns it as stored."""
    path = f"{job_folder(spark, 'customer_stats', source)}/customer_stats"
    return _write_and_read(customers.customer_stats(_t(spark, source)), path)


def delivered_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Writes the delivered line facts partitioned by order month; returns them as stored."""
    from orderlens.functions.columns import month_key

    df = audits.delivered_order_lines(_t(spark, source))
    path = f"{job_folder(spark, 'delivered_order_lines', source)}/delivered_order_lines"
    stored = _write_and_read(df.withColumn("order_month", month_key("order_date")), path, ["order_month"])
    return stored.select(*df.columns)


def order_lines_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Writes the wide line table and returns it as stored."""
    path = f"{job_folder(spark, 'order_lines_enriched', source)}/order_lines_enriched"
    return _write_and_read(audits.order_lines_enriched(_t(spark, source)), path)


# ---- integrity checks and warehouse loads ---------------------------------


def _tables_dict(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return _t(spark, source).as_dict()


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import quality

    return quality.check_primary_keys(_tables_dict(spark, source))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import quality

    return quality.check_not_null(_tables_dict(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import quality

    return quality.check_foreign_keys(_tables_dict(spark, source))


def warehouse_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the four tables if they pass every check; raises IntegrityError otherwise."""
    from orderlens.sources import warehouse

    root = f"{job_folder(spark, 'warehouse', source)}/tables"
    return warehouse.warehouse_rebuild(spark, _tables_dict(spark, source), root)


def clean_and_load(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.sources import warehouse

    folder = job_folder(spark, "clean_and_load", source)
    return warehouse.clean_and_load(spark, _tables_dict(spark, source), f"{folder}/tables", f"{folder}/quarantine")


def clustered_layout(spark: SparkSession, source: str) -> DataFrame:
    import hashlib

    from orderlens.sources import warehouse

    t = _t(spark, source)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:8]
    folder = job_folder(spark, "clustered_layout", source)
    return warehouse.clustered_layout(spark, t.orders, t.order_items, folder, database=f"shop_layout_{tag}")


def csv_export_customers(spark: SparkSession, source: str) -> DataFrame:
    """Exports customers as CSV and returns the export read back with the customers schema."""
    from orderlens.model import CUSTOMERS_SCHEMA
    from orderlens.sources.csv_files import csv_export, csv_ingest

    path = f"{job_folder(spark, 'csv_export_customers', source)}/customers_csv"
    _log.info("wrote %s customers to %s", csv_export(read_table(spark, source, "customers"), path), path)
    return csv_ingest(spark, CUSTOMERS_SCHEMA, path)


def sql_over_tables(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import batch

    return batch.sql_over_tables(spark, _t(spark, source), batch.SAMPLE_SQL)


def report_batch(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import batch

    root = f"{job_folder(spark, 'report_batch', source)}/reports"
    return batch.report_batch(spark, _t(spark, source), root)


# ---- CSV landing ingest ----------------------------------------------------


def _landing_job(spark: SparkSession, source: str, target: str | None) -> DataFrame:
    from orderlens.sources import landing

    folder = job_folder(spark, "csv_ingest", source)
    classified = landing.classify_lines(read_table(spark, source, "landing_lines"))
    if target is None:
        return _write_and_read(landing.quarantine(classified), f"{folder}/csv_quarantine")
    return _write_and_read(landing.typed_table(classified, target), f"{folder}/{target}")


def ingest_customers_csv(spark: SparkSession, source: str) -> DataFrame:
    return _landing_job(spark, source, "customers")


def ingest_products_csv(spark: SparkSession, source: str) -> DataFrame:
    return _landing_job(spark, source, "products")


def ingest_orders_csv(spark: SparkSession, source: str) -> DataFrame:
    return _landing_job(spark, source, "orders")


def ingest_order_items_csv(spark: SparkSession, source: str) -> DataFrame:
    return _landing_job(spark, source, "order_items")


def csv_quarantine(spark: SparkSession, source: str) -> DataFrame:
    return _landing_job(spark, source, None)


def landing_to_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Inserts the drops' new rows into the stored tables, in a warehouse folder that begins with this run."""
    from orderlens.sources import inserts, landing

    classified = landing.classify_lines(read_table(spark, source, "landing_lines"))
    incoming = {table: landing.typed_table(classified, "orders" if table == "shop_orders" else table) for table in SHOP_TABLES}
    root = f"{job_folder(spark, 'landing_to_warehouse', source)}/{uuid.uuid4().hex}"
    return inserts.insert_new_rows(spark, incoming, _tables_dict(spark, source), root)


# ---- order-status feed ---------------------------------------------------------


def _events(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "order_status_events")


def _events_stream_path(source: str) -> str:
    from orderlens.streaming.feed import single_file_glob

    return single_file_glob(f"{source.rstrip('/')}/order_status_events.parquet")


def late_status_events(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import feed

    return feed.late_status_events(_events(spark, source))


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import feed

    return feed.status_transitions(_events(spark, source))


def status_feed_gaps(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import feed

    return feed.status_feed_gaps(_events(spark, source))


def order_status_history(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import lifecycle

    return lifecycle.order_status_history(_events(spark, source))


def orders_under_way_daily(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import lifecycle

    return lifecycle.orders_under_way_daily(
        _events(spark, source), read_table(spark, source, "shop_orders"), read_table(spark, source, "order_items")
    )


def delivery_time_curve(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import delivery

    return delivery.delivery_time_curve(_events(spark, source))


def status_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import delivery

    return delivery.status_at_purchase(read_table(spark, source, "shop_orders"), _events(spark, source))


def order_fulfilment_times(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import feed

    return feed.order_fulfilment_times(read_table(spark, source, "shop_orders"), _events(spark, source))


def order_status_merge(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the merged orders table and the events of unknown orders as one
    generation; rerunning gives the same tables.  Returns the merged orders."""
    from orderlens.plans import feed
    from orderlens.sources import warehouse

    orders = read_table(spark, source, "shop_orders")
    events = _events(spark, source)
    root = f"{job_folder(spark, 'order_status_merge', source)}/tables"
    warehouse.publish(
        spark,
        root,
        {
            "orders": feed.order_status_merge(orders, events),
            "unknown_order_events": feed.unknown_order_events(orders, events),
        },
    )
    return warehouse.read_published(spark, root, "orders")


def status_event_dedup(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.streaming import feed as streams

    folder = job_folder(spark, "status_event_dedup", source, "order_status_events")
    return streams.status_event_dedup(
        spark, _events_stream_path(source), f"{folder}/events", f"{folder}/checkpoint"
    )


def status_event_counts_hourly(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.streaming import feed as streams

    folder = job_folder(spark, "status_event_counts_hourly", source, "order_status_events")
    return streams.status_event_counts_hourly(
        spark, _events_stream_path(source), f"{folder}/hourly", f"{folder}/checkpoint"
    )


def order_status_stream_merge(spark: SparkSession, source: str) -> DataFrame:
    """Reads what the feed has brought since the last run, publishes the orders merged with it and returns them."""
    from orderlens.sources import warehouse
    from orderlens.streaming import feed as streams

    folder = job_folder(spark, "order_status_stream_merge", source, "order_status_events")
    merged = streams.order_status_stream_merge(
        spark, read_table(spark, source, "shop_orders"), _events_stream_path(source), f"{folder}/winners", f"{folder}/checkpoint"
    )
    warehouse.publish(spark, f"{folder}/tables", {"orders": merged})
    return warehouse.read_published(spark, f"{folder}/tables", "orders")


def stuck_order_alerts(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.streaming import alerts

    folder = job_folder(spark, "stuck_order_alerts", source, "order_status_events")
    return alerts.stuck_order_alerts(spark, _events_stream_path(source), f"{folder}/alerts", f"{folder}/checkpoint")


def revenue_recognized_daily(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.streaming import feed as streams

    folder = job_folder(spark, "revenue_recognized_daily", source, "order_status_events")
    return streams.revenue_recognized_daily(
        spark,
        read_table(spark, source, "shop_orders"),
        read_table(spark, source, "order_items"),
        _events_stream_path(source),
        f"{folder}/firsts",
        f"{folder}/checkpoint",
    )


# ---- generated stand-in data ---------------------------------------------------


def generate_orders(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import generate

    return generate.generate_orders(read_table(spark, source, "customers"))


def generate_order_items(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import generate

    return generate.generate_order_items(read_table(spark, source, "shop_orders"), read_table(spark, source, "products"))


def landing_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.streaming import landing as landing_stream
    from orderlens.streaming.feed import single_file_glob

    folder = job_folder(spark, "landing_stream_ingest", source, "landing_lines")
    return landing_stream.landing_stream_ingest(
        spark,
        single_file_glob(f"{source.rstrip('/')}/landing_lines.parquet"),
        f"{folder}/out",
        f"{folder}/checkpoint",
    )


# ---- learned views -----------------------------------------------------------------


def customer_clusters(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import models

    return models.customer_clusters(_t(spark, source))


def return_risk_model(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import models

    return models.return_risk_model(_t(spark, source))


def demand_forecast_monthly(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import models

    return models.demand_forecast_monthly(_t(spark, source))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.plans import recommend

    return recommend.product_recommendations(_t(spark, source))


def customer_value_deciles(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_value_deciles(_t(spark, source))


def repeat_purchase_interval(spark: SparkSession, source: str) -> DataFrame:
    return customers.repeat_purchase_interval(_t(spark, source))


def category_price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    return sales.category_price_elasticity(_t(spark, source))


def segment_discount_response(spark: SparkSession, source: str) -> DataFrame:
    return sales.segment_discount_response(_t(spark, source))


def revenue_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    return sales.revenue_change_drivers(_t(spark, source))


def customer_master(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_master(read_table(spark, source, "customers"))


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    return sales.basket_size_distribution(_t(spark, source))


# ---- building blocks over the whole tables ------------------------------------


def csv_export(spark: SparkSession, source: str) -> DataFrame:
    """Exports the four shop tables as CSV folders with fixed column order and
    reports (table_name, row_count) counted from the written files."""
    from orderlens.model import SCHEMAS
    from orderlens.sources.csv_files import csv_export as write_csv
    from orderlens.sources.csv_files import csv_ingest

    root = f"{job_folder(spark, 'csv_export', source)}/tables"
    counts = None
    for table in ("customers", "products", "shop_orders", "order_items"):
        path = f"{root}/{table}"
        write_csv(read_table(spark, source, table), path, [f.name for f in SCHEMAS[table].fields])
        written = csv_ingest(spark, SCHEMAS[table], path).agg(F.count(F.lit(1)).alias("row_count"))
        part = written.select(F.lit(table).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def csv_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Writes the order lines as CSV and reads them back typed, by position."""
    from orderlens.model import ORDER_ITEMS_SCHEMA
    from orderlens.sources.csv_files import csv_export as write_csv
    from orderlens.sources.csv_files import csv_ingest as read_csv

    path = f"{job_folder(spark, 'csv_ingest', source)}/order_items_csv"
    write_csv(read_table(spark, source, "order_items"), path)
    return read_csv(spark, ORDER_ITEMS_SCHEMA, path)


def orders_with_status(spark: SparkSession, source: str) -> DataFrame:
    return blocks.orders_with_status(_t(spark, source))


def line_revenue(spark: SparkSession, source: str) -> DataFrame:
    return blocks.line_revenue_column(_t(spark, source))


def line_cost_profit(spark: SparkSession, source: str) -> DataFrame:
    return blocks.line_cost_profit(_t(spark, source))


def status_flag(spark: SparkSession, source: str) -> DataFrame:
    return blocks.status_flags(_t(spark, source))


def loyalty_band(spark: SparkSession, source: str) -> DataFrame:
    return blocks.loyalty_bands(_t(spark, source))


def order_lines(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import relations

    return relations.order_lines(_t(spark, source))


def product_lines(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import relations

    return relations.product_lines(_t(spark, source))


def customer_lines(spark: SparkSession, source: str) -> DataFrame:
    from orderlens.operators import relations

    return relations.customer_lines(_t(spark, source))


def sales_totals(spark: SparkSession, source: str) -> DataFrame:
    return blocks.sales_totals(_t(spark, source))


def distinct_orders(spark: SparkSession, source: str) -> DataFrame:
    return blocks.distinct_orders(_t(spark, source))


def average_line_value(spark: SparkSession, source: str) -> DataFrame:
    return blocks.average_line_value(_t(spark, source))


def status_line_counts(spark: SparkSession, source: str) -> DataFrame:
    return blocks.status_line_counts(_t(spark, source))


def percent_of(spark: SparkSession, source: str) -> DataFrame:
    return blocks.status_line_shares(_t(spark, source))


def band_summary(spark: SparkSession, source: str) -> DataFrame:
    return blocks.band_summary(_t(spark, source))


def rank_within(spark: SparkSession, source: str) -> DataFrame:
    return blocks.rank_in_country(_t(spark, source))


def top_per_group(spark: SparkSession, source: str) -> DataFrame:
    return blocks.top_per_country(_t(spark, source))


def sort_report(spark: SparkSession, source: str) -> DataFrame:
    return blocks.orders_by_date_and_value(_t(spark, source))


def top_k(spark: SparkSession, source: str) -> DataFrame:
    return blocks.top_orders(_t(spark, source))


def sort_by_group_min(spark: SparkSession, source: str) -> DataFrame:
    return blocks.categories_by_first_sale(_t(spark, source))


def month_key(spark: SparkSession, source: str) -> DataFrame:
    return blocks.order_months(_t(spark, source))


def shift_iso_date(spark: SparkSession, source: str) -> DataFrame:
    return blocks.signup_plus_days(_t(spark, source))


def round_money(spark: SparkSession, source: str) -> DataFrame:
    return blocks.half_prices(_t(spark, source))


def customer_label(spark: SparkSession, source: str) -> DataFrame:
    return blocks.customer_labels(_t(spark, source))


def variant_label(spark: SparkSession, source: str) -> DataFrame:
    return blocks.variant_labels(_t(spark, source))


def thousands_label(spark: SparkSession, source: str) -> DataFrame:
    return blocks.country_revenue_labels(_t(spark, source))


def seeded_uniform(spark: SparkSession, source: str) -> DataFrame:
    """A repeatable draw in [0, 1) for every stored order id (seed 42, tag "status")."""
    from orderlens.operators import generate

    orders = read_table(spark, source, "shop_orders")
    return orders.select("order_id", generate.seeded_uniform(42, "status", F.col("order_id")).alias("u"))


def weighted_choice(spark: SparkSession, source: str) -> DataFrame:
    """A status drawn from the shop's status mix for every stored order id."""
    from orderlens.operators import generate

    orders = read_table(spark, source, "shop_orders")
    u = generate.seeded_uniform(42, "status", F.col("order_id"))
    return orders.select("order_id", generate.weighted_choice(u, generate.STATUS_WEIGHTS).alias("drawn_status"))


def generate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Stand-in customers, as many as the stored table has rows."""
    from orderlens.operators import generate

    customers = read_table(spark, source, "customers")
    return generate.generate_customers(customers, n=customers.count())


def generate_products(spark: SparkSession, source: str) -> DataFrame:
    """A stand-in for every stored product."""
    from orderlens.operators import generate

    return generate.generate_products(read_table(spark, source, "products"))
