"""The star schema interface used by marts, backed by stored silver tables or derived on the fly from bronze."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.attributes import customer_segment
from tillhouse.model import (
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    PAIR_TOTALS,
    SALES_FACT,
    TRANSACTIONS,
    Source,
)
from tillhouse.plans import silver
from tillhouse.plans.totals import pair_totals
from tillhouse.sources.tables import MONTH_PARTITION
from tillhouse.sources.warehouse import Warehouse


class BronzeStore(Protocol):
    """A provider of bronze data, such as a warehouse or a dataset directory."""

    def bronze(
        self, source: Source, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Return the bronze rows of a source, optionally filtered to the given batches."""


class StarSchema(Protocol):
    """The five silver tables, plus the two narrow lookup tables that most marts need.

    ``sales`` is the fact table with an extra ``sale_month`` column. Filtering on it enables partition pruning.
    """

    sales: DataFrame
    articles: DataFrame
    customers: DataFrame
    calendar: DataFrame
    totals: DataFrame
    categories: DataFrame
    segments: DataFrame


def _categories(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", col("product_group_name").alias("category"))


def _customer_segments(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", customer_segment().alias("customer_segment"))


class StoredStarSchema:
    """A star schema backed by the silver tables of a warehouse.

    File listings are cached on first access, so create a new instance after each load.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    @cached_property
    def sales(self) -> DataFrame:
        return (
            self._warehouse.table(SALES_FACT)
            .scan()
            .withColumnRenamed(MONTH_PARTITION, "sale_month")
        )

    @cached_property
    def articles(self) -> DataFrame:
        return self._warehouse.table(DIM_ARTICLE).read()

    @cached_property
    def customers(self) -> DataFrame:
        return self._warehouse.table(DIM_CUSTOMER).read()

    @cached_property
    def calendar(self) -> DataFrame:
        return self._warehouse.table(DIM_DATE).read()

    @cached_property
    def totals(self) -> DataFrame:
        return PAIR_TOTALS.for_readers(
            self._warehouse.table(PAIR_TOTALS).scan_buckets()
        )

    @cached_property
    def categories(self) -> DataFrame:
        return _categories(self.articles)

    @cached_property
    def segments(self) -> DataFrame:
        return _customer_segments(self.customers)


class DerivedStarSchema:
    """A star schema derived from all bronze batches, including incomplete ones. Nothing is written to storage."""

    def __init__(self, store: BronzeStore) -> None:
        self._store = store

    @cached_property
    def sales(self) -> DataFrame:
        return silver.to_sales_lines(self._store.bronze(TRANSACTIONS))

    @cached_property
    def articles(self) -> DataFrame:
        return DIM_ARTICLE.for_readers(
            silver.article_dimension(self._store.bronze(ARTICLES))
        )

    @cached_property
    def customers(self) -> DataFrame:
        return DIM_CUSTOMER.for_readers(
            silver.customer_dimension(self._store.bronze(CUSTOMERS))
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return silver.calendar(self._store.bronze(TRANSACTIONS))

    @cached_property
    def totals(self) -> DataFrame:
        return PAIR_TOTALS.for_readers(pair_totals(self.sales))

    @cached_property
    def categories(self) -> DataFrame:
        return _categories(
            silver.get_latest_records(
                self._store.bronze(ARTICLES), ARTICLES, up_to="product_group_name"
            )
        )

    @cached_property
    def segments(self) -> DataFrame:
        return _customer_segments(
            silver.get_latest_records(
                self._store.bronze(CUSTOMERS), CUSTOMERS, up_to="club_member_status"
            )
        )


class FilteredBronzeStore:
    """A view of a bronze store that excludes the given batches, as if they had not been ingested yet."""

    def __init__(self, store: BronzeStore, batch_ids: Collection[str]) -> None:
        self._store = store
        self._hidden = list(batch_ids)

    def bronze(
        self, source: Source, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Return the bronze rows of a source, omitting the excluded batches."""
        return self._store.bronze(source, batch_ids).filter(
            ~col("batch_id").isin(self._hidden)
        )
