"""Queries that load bronze batches into individual silver tables or the full star schema."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.errors import LoadRejectedError
from tillhouse.functions.dates import parse_months
from tillhouse.jobs.dimensions import upsert_articles, upsert_customers
from tillhouse.jobs.ledger import Ledger
from tillhouse.jobs.silver import (
    backfill,
    extend_calendar,
    load_backlog,
    load_batch,
    load_fact,
)
from tillhouse.model import ARTICLES, CUSTOMERS, PAIR_TOTALS, SALES_FACT, TRANSACTIONS
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.bronze import batch_ids_of
from tillhouse.plans.contents import summarize_silver
from tillhouse.plans.silver import (
    plan_month_loads,
    newest_sale_date,
    sale_months,
    to_sales_lines,
)
from tillhouse.plans.star import DerivedStarSchema, StoredStarSchema
from tillhouse.plans.totals import (
    reconcile_customer_totals,
    merge_totals,
    pair_totals,
    plan_totals_refresh,
)
from tillhouse.queries.bronze import bronze_type_transactions
from tillhouse.queries.inputs import split_latest_batch, derive_star_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_silver(spark: SparkSession, data_dir: str, passes: int = 2) -> DataFrame:
    """Load all bronze batches into an empty silver layer, oldest first, and report row counts after each batch."""
    return load_backlog(Warehouse.temporary(spark), Dataset(spark, data_dir), passes)


def load_silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial and then a full incremental load of the latest batch, and summarize silver after each run.

    Run 0 backfills all other batches. Run 1 loads the batch's last month and skips the totals. Run 2 is the full load.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history, latest_batch_ids = split_latest_batch(dataset)
    months, _ = run_concurrently(
        spark,
        partial(
            sale_months, to_sales_lines(dataset.bronze(TRANSACTIONS, latest_batch_ids))
        ),
        partial(backfill, warehouse, history),
    )

    def summarize_run(run_no: int) -> DataFrame:
        return materialize(
            summarize_silver(StoredStarSchema(warehouse)).select(
                lit(run_no).alias("run_no"), "*"
            )
        )

    summaries = [summarize_run(0)]
    for run_no, (requested_months, skip_totals) in enumerate(
        [(months[-1:], True), ([], False)], start=1
    ):
        try:
            for batch_id in latest_batch_ids:
                load_batch(warehouse, batch_id, requested_months, skip_totals, dataset)
        except LoadRejectedError as exc:
            log.warning("%s", exc)
        summaries.append(summarize_run(run_no))
    return union_by_name(summaries)


def silver_dim_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the article dimension and return the stored table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history, latest_batch_ids = split_latest_batch(dataset, ARTICLES)
    upsert_articles(warehouse, history.bronze(ARTICLES))
    return upsert_articles(warehouse, dataset.bronze(ARTICLES, latest_batch_ids)).read()


def silver_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the customer dimension and return the stored table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history, latest_batch_ids = split_latest_batch(dataset, CUSTOMERS)
    upsert_customers(warehouse, history.bronze(CUSTOMERS))
    return upsert_customers(
        warehouse, dataset.bronze(CUSTOMERS, latest_batch_ids)
    ).read()


def silver_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover the latest batch and return the stored table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history, latest_batch_ids = split_latest_batch(dataset)
    extend_calendar(warehouse, history.bronze(TRANSACTIONS))
    return extend_calendar(
        warehouse, dataset.bronze(TRANSACTIONS, latest_batch_ids)
    ).read()


def silver_fact_sales_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, reload one to demonstrate idempotency, and return the stored sales fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    loaded_batch_ids = load_fact(warehouse, dataset.bronze(TRANSACTIONS))
    load_fact(warehouse, dataset.bronze(TRANSACTIONS, loaded_batch_ids[-1:]))
    return warehouse.table(SALES_FACT).read()


def silver_fact_month_refresh(
    spark: SparkSession, data_dir: str, months: str = "2020-12-01"
) -> DataFrame:
    """Load only the given months of the pending batches and return the stored sales fact table."""
    warehouse = Warehouse.temporary(spark)
    fact_table = warehouse.table(SALES_FACT)
    incoming_df, _ = run_concurrently(
        spark,
        partial(bronze_type_transactions, spark, data_dir),
        partial(
            fact_table.replace, derive_star_schema(spark, data_dir).sales, is_copy=True
        ),
    )
    load_fact(warehouse, incoming_df, parse_months(months))
    return fact_table.read()


def silver_month_plan(
    spark: SparkSession,
    data_dir: str,
    months: str = "2020-11-01, 2020-10-01,2020-11-01",
) -> DataFrame:
    """Return the dry-run plan for loading the given months, with one decision per batch and month."""
    return plan_month_loads(
        Dataset(spark, data_dir).bronze(TRANSACTIONS), parse_months(months)
    )


def stats_merge_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer-article totals after merging the latest batch without rescanning earlier sales."""
    dataset = Dataset(spark, data_dir)
    totals_table = Warehouse.temporary(spark).table(PAIR_TOTALS)
    history, latest_batch_ids = split_latest_batch(dataset)
    delta_df, _ = run_concurrently(
        spark,
        partial(
            materialize,
            pair_totals(to_sales_lines(dataset.bronze(TRANSACTIONS, latest_batch_ids))),
        ),
        partial(totals_table.replace, pair_totals(DerivedStarSchema(history).sales)),
    )
    totals_table.merge(delta_df, merge_totals)
    return totals_table.read()


def stats_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pending corrections to previously loaded batches and return the stored totals."""
    ledger = Ledger(Warehouse.temporary(spark))
    incoming_df, _ = run_concurrently(
        spark,
        partial(bronze_type_transactions, spark, data_dir),
        partial(ledger.backfill, derive_star_schema(spark, data_dir).sales),
    )
    ledger.load(
        to_sales_lines(incoming_df),
        sorted(batch_ids_of(incoming_df) & ledger.fact.units()),
    )
    return ledger.totals.read()


def stats_rebuild_by_prefix(
    spark: SparkSession, data_dir: str, prefix_length: int = 2
) -> DataFrame:
    """Load pending batches into the fact table only, repair the totals, and report changes by customer ID prefix."""
    ledger = Ledger(Warehouse.temporary(spark))
    incoming_df, _ = run_concurrently(
        spark,
        lambda: to_sales_lines(bronze_type_transactions(spark, data_dir)),
        partial(ledger.backfill, derive_star_schema(spark, data_dir).sales),
    )
    ledger.write_fact(incoming_df, sorted(batch_ids_of(incoming_df)), defer=True)
    return ledger.repair(prefix_length)


def stats_refresh_plan(
    spark: SparkSession, data_dir: str, prefix_length: int = 2
) -> DataFrame:
    """Report each pending batch's totals refresh strategy (merge or rebuild) and workload per customer ID prefix."""
    sales_df = derive_star_schema(spark, data_dir).sales
    return plan_totals_refresh(
        bronze_type_transactions(spark, data_dir), sales_df, prefix_length
    )


def load_silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the latest batch's fact table write, restart the load, and then rerun it.

    Returns a per-customer reconciliation of the final fact table and totals. Neither may lose or duplicate a purchase.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history, latest_batch_ids = split_latest_batch(dataset)
    sales_df = to_sales_lines(dataset.bronze(TRANSACTIONS, latest_batch_ids))
    Ledger(warehouse).backfill(DerivedStarSchema(history).sales)
    Ledger(warehouse).write_fact(sales_df, latest_batch_ids)
    restarted_ledger = Ledger(warehouse)
    restarted_ledger.load(sales_df, latest_batch_ids)
    restarted_ledger.load(sales_df, latest_batch_ids)
    return reconcile_customer_totals(
        restarted_ledger.totals.read(), restarted_ledger.fact.read()
    )


def load_silver_skip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest batch's last month without updating the totals, then load the full batch.

    Returns the customer-article pairs whose totals were stale between the two loads.
    """
    dataset = Dataset(spark, data_dir)
    ledger = Ledger(Warehouse.temporary(spark))
    history, latest_batch_ids = split_latest_batch(dataset)
    sales_df = to_sales_lines(dataset.bronze(TRANSACTIONS, latest_batch_ids))
    max_date, _ = run_concurrently(
        spark,
        partial(newest_sale_date, sales_df),
        partial(ledger.backfill, DerivedStarSchema(history).sales),
    )
    ledger.write_fact(
        sales_df, latest_batch_ids, months=[max_date.replace(day=1)] if max_date else []
    )
    stale_pairs_df = materialize(ledger.lagging_pairs())
    ledger.load(sales_df, latest_batch_ids)
    return stale_pairs_df


def table_storage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales fact table's row, data file and byte counts per month, plus a total row with a null month."""
    fact_table = Warehouse.temporary(spark).table(SALES_FACT)
    fact_table.replace(derive_star_schema(spark, data_dir).sales, is_copy=True)
    return fact_table.storage_by_month().withColumnRenamed("month", "sale_month")
