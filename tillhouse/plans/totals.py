"""Purchase totals per customer-article pair, maintained by incremental merge or by rebuild."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillhouse.functions.money import divide_money, sum_money, sum_money_or_zero
from tillhouse.model import AMOUNT, PAIR_KEY, PAIR_TOTALS
from tillhouse.operators.bloom import maybe_among
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.bronze import batch_ids_of
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Values of the ``role`` column produced by ``union_replay_inputs``.
_TOUCHED_PAIR, _RECOUNTED_LINE, _ADDED_LINE = range(3)


def _with_average_price(totals: DataFrame) -> DataFrame:
    """Add ``avg_price``, skipping the expensive decimal division in the common case of a single priced line."""
    revenue = col("total_revenue")
    priced_cnt = col("priced_cnt")
    avg_price = when(priced_cnt == 1, revenue).otherwise(
        divide_money(revenue, priced_cnt)
    )
    return PAIR_TOTALS.conform(totals.withColumn("avg_price", avg_price))


def _pair_aggregates(
    sale_date: Column, price: Column, line_cnt: Column
) -> list[Column]:
    return [
        F.min(sale_date).alias("first_purchase_date"),
        F.max(sale_date).alias("last_purchase_date"),
        line_cnt.alias("purchase_cnt"),
        sum_money(price).alias("total_revenue"),
        count(price).alias("priced_cnt"),
    ]


def pair_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales per customer-article pair, dropping rows where either key is null."""
    measures = _pair_aggregates(col("sale_date"), col("price"), count("*"))
    return _with_average_price(
        sales.dropna(subset=PAIR_KEY).groupBy(*PAIR_KEY).agg(*measures)
    )


def summed_totals(partial_totals: DataFrame) -> DataFrame:
    """Combine partial totals from any number of disjoint sets of sales into one row per pair."""
    return _with_average_price(
        partial_totals.groupBy(*PAIR_KEY).agg(
            F.min("first_purchase_date").alias("first_purchase_date"),
            F.max("last_purchase_date").alias("last_purchase_date"),
            *(F.sum(name).alias(name) for name in ("purchase_cnt", "priced_cnt")),
            sum_money("total_revenue").alias("total_revenue"),
        )
    )


def merge_totals(
    stored: DataFrame, added: DataFrame, replaces: str | None = None
) -> DataFrame:
    """Merge the totals of two disjoint sets of sales, combining matched pairs and keeping unmatched ones as they are.

    ``replaces`` names a boolean column of ``added``. Where it is true, the added total overwrites the stored one.
    """

    def get_old_and_new(name: str) -> tuple[Column, Column]:
        old = col(f"stored.{name}")
        return when(col(replaces), None).otherwise(old) if replaces else old, col(
            f"added.{name}"
        )

    def null_safe_sum(name: str) -> Column:
        old, new = get_old_and_new(name)
        return coalesce(old + new, old, new).alias(name)

    joined = stored.alias("stored").join(added.alias("added"), list(PAIR_KEY), "full")
    return _with_average_price(
        joined.select(
            *PAIR_KEY,
            least(*get_old_and_new("first_purchase_date")).alias("first_purchase_date"),
            greatest(*get_old_and_new("last_purchase_date")).alias(
                "last_purchase_date"
            ),
            *map(null_safe_sum, ["purchase_cnt", "total_revenue", "priced_cnt"]),
        )
    )


def compute_totals_for_pairs(sales: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute totals from all ``sales`` for the given pairs only. Pairs without sales are omitted.

    A Bloom filter on the pair keys pre-filters sales before the shuffle. The remaining rows are aggregated before the
    exact semi join, so the join shuffles one row per pair regardless of skew.
    """
    keys = pairs.select(*PAIR_KEY)
    return pair_totals(maybe_among(sales, keys, PAIR_KEY)).join(
        keys, list(PAIR_KEY), "left_semi"
    )


def union_replay_inputs(
    sales: DataFrame, added: DataFrame, affected_pairs: DataFrame
) -> DataFrame:
    """Union ``affected_pairs``, their Bloom filter matches in ``sales``, and the ``added`` sales, tagged by ``role``.

    A single DataFrame can be bucketed in one shuffle. Joining the inputs would need additional shuffles once the
    pairs are too large to broadcast.
    """
    keys = affected_pairs.select(*PAIR_KEY)
    columns = [*PAIR_KEY, "sale_date", "price"]
    inputs_by_role = {
        _TOUCHED_PAIR: keys,
        _RECOUNTED_LINE: maybe_among(sales, keys, PAIR_KEY).select(*columns),
        _ADDED_LINE: added.dropna(subset=PAIR_KEY).select(*columns),
    }
    return union_by_name(
        df.withColumn("role", lit(role)) for role, df in inputs_by_role.items()
    )


def replay_changes(replay_inputs: DataFrame) -> DataFrame:
    """Aggregate the output of ``union_replay_inputs`` into one change per pair.

    Pairs flagged ``is_touched`` are recomputed from all their sales; other pairs get a delta from the added sales.
    """

    def aggregate_role(role: int) -> Column:
        has_role = col("role") == role
        sale_date, price = (
            when(has_role, col(name)) for name in ("sale_date", "price")
        )
        return struct(*_pair_aggregates(sale_date, price, count_if(has_role)))

    is_touched = bool_or(col("role") == _TOUCHED_PAIR)
    change = when(is_touched, aggregate_role(_RECOUNTED_LINE)).otherwise(
        aggregate_role(_ADDED_LINE)
    )
    return (
        replay_inputs.groupBy(*PAIR_KEY)
        .agg(is_touched.alias("is_touched"), change.alias("change"))
        .select(*PAIR_KEY, "is_touched", "change.*")
        .filter(col("is_touched") | (col("purchase_cnt") > 0))
    )


def merge_replay(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``replay_changes`` into the stored totals, dropping pairs with no remaining sales."""
    return merge_totals(stored, changes, replaces="is_touched").filter(
        col("purchase_cnt") > 0
    )


def reconcile_customer_totals(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer's line count and revenue from both the sales fact and the stored totals, for comparison."""
    sales_lines = sales.dropna(subset="customer_id").select("customer_id", "price")
    return (
        stored.unionByName(sales_lines, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count_if(col("purchase_cnt").isNull()).alias("fact_lines"),
            sum_money("price").alias("fact_revenue"),
            count("purchase_cnt").alias("pair_cnt"),
            zeroifnull(F.sum("purchase_cnt")).alias("stats_lines"),
            sum_money("total_revenue").alias("stats_revenue"),
            F.max("last_purchase_date").alias("last_purchase_date"),
        )
    )


def lagging_totals(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return pairs whose recomputed line count exceeds the stored count, along with the missing revenue."""
    # Hint a sort-merge join: sorted totals compress so well that Spark would underestimate their size and broadcast them.
    joined = recomputed.alias("fact").join(
        stored.hint("merge").alias("stored"), list(PAIR_KEY), "left"
    )

    def stored_or_zero(name: str) -> Column:
        return coalesce(f"stored.{name}", lit(0))

    missing_revenue = when(
        col("fact.priced_cnt") > stored_or_zero("priced_cnt"),
        col("fact.total_revenue") - stored_or_zero("total_revenue"),
    )
    return joined.filter(
        col("fact.purchase_cnt") > stored_or_zero("purchase_cnt")
    ).select(
        *PAIR_KEY,
        stored_or_zero("purchase_cnt").alias("stored_cnt"),
        col("fact.purchase_cnt").alias("fact_cnt"),
        missing_revenue.cast(AMOUNT).alias("missing_revenue"),
    )


def customer_prefix(length: int) -> Column:
    """Return the first ``length`` characters of the customer ID, used to split the pairs into groups."""
    return substring("customer_id", 1, length)


def summarize_repairs_by_prefix(
    before: DataFrame, after: DataFrame, prefix_length: int = 2
) -> DataFrame:
    """Count the pairs a rebuild inserted, deleted and updated per customer ID prefix, with the resulting totals."""
    values = struct(*(name for name in after.columns if name not in PAIR_KEY))
    joined = before.select(*PAIR_KEY, values.alias("old")).join(
        after.select(*PAIR_KEY, values.alias("new")), list(PAIR_KEY), "full"
    )
    old, new = col("old"), col("new")
    return joined.groupBy(customer_prefix(prefix_length).alias("prefix_value")).agg(
        count_if(old.isNull()).alias("inserted_pairs"),
        count_if(new.isNull()).alias("deleted_pairs"),
        count_if(old != new).alias("updated_pairs"),
        count(new).alias("pair_cnt"),
        zeroifnull(F.sum("new.purchase_cnt")).alias("line_cnt"),
        sum_money_or_zero("new.total_revenue").alias("revenue"),
    )


def plan_totals_refresh(
    incoming: DataFrame, sales: DataFrame, prefix_length: int = 2
) -> DataFrame:
    """Choose merge or rebuild per incoming batch and customer ID prefix, and count the affected lines and pairs."""
    line_counts = (
        incoming.dropna(subset=PAIR_KEY)
        .groupBy("batch_id", *PAIR_KEY)
        .agg(count("*").alias("line_cnt"))
    )
    incoming_pairs, stored_batches = run_concurrently(
        sales.sparkSession,
        partial(materialize, line_counts),
        partial(batch_ids_of, sales),
    )
    stored_pairs = compute_totals_for_pairs(sales, incoming_pairs).select(
        *PAIR_KEY, lit(True).alias("is_stored")
    )
    refresh_strategy = when(
        col("batch_id").isin(list(stored_batches)), "rebuild"
    ).otherwise("merge")
    return (
        incoming_pairs.join(stored_pairs, list(PAIR_KEY), "left")
        .groupBy("batch_id", customer_prefix(prefix_length).alias("prefix_value"))
        .agg(
            refresh_strategy.alias("route"),
            F.sum("line_cnt").alias("line_cnt"),
            count("*").alias("impacted_pairs"),
            count("is_stored").alias("stored_pairs"),
        )
    )
