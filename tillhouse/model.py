"""Lakehouse table definitions: the schema, keys and partitioning of each table, by layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

PRICE = "decimal(12,4)"
AMOUNT = "decimal(18,4)"

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format column names and Spark SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table named ``<layer>.<table>``.

    Attributes:
        key: The primary key columns, if any.
        unit: The column that defines the unit of loading and overwriting, such as the batch id.
        month_of: The date column used to partition the table by month.
        monthly: Whether ``month_of`` has one value per month and is therefore the partition column itself.
        sliced: Whether a monthly table is computed in task-sized slices that are written without repartitioning.
        bucketed: Whether the files are bucketed by key. Used for tables that every load merges into.
        bucket_by: The subset of the key to bucket by. Defaults to the full key.
        upkeep: Internal columns that are needed only for those merges, not by readers.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    unit: str | None = None
    month_of: str | None = None
    monthly: bool = False
    sliced: bool = False
    bucketed: bool = False
    bucket_by: tuple[str, ...] = ()
    upkeep: tuple[str, ...] = ()
    description: str = ""

    @property
    def measures(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def bucket_key(self) -> tuple[str, ...]:
        """The columns the table is bucketed by."""
        return self.bucket_by or self.key

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the declared columns, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` as {dtype}) as `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def for_readers(self, df: DataFrame) -> DataFrame:
        """Drop the internal ``upkeep`` columns."""
        return df.drop(*self.upkeep)


# Audit columns are added to every bronze row. VERSION_ORDER sorts the versions of a key, most significant first.
AUDIT_COLUMNS = {
    "ingest_ts": "timestamp_ntz",
    "source_file_name": "string",
    "batch_id": "string",
}
VERSION_ORDER = ("ingest_ts", "batch_id", "source_file_name")


@dataclass(frozen=True)
class Source:
    """One of the three source CSV files. If ``strict`` is set, a single malformed value fails the load."""

    name: str
    file_name: str
    columns: Columns
    strict: bool
    key: str | None = None
    month_of: str | None = None

    @property
    def folder(self) -> str:
        """The raw zone directory where this source's files land."""
        return self.file_name.removesuffix(".csv")

    @property
    def text_columns(self) -> Columns:
        """The raw schema, with every column typed as a string."""
        return dict.fromkeys(self.columns, "string")

    @property
    def bronze(self) -> TableSpec:
        """The bronze table that stores the typed records of every batch from this source."""
        return TableSpec(
            f"bronze.{self.name}",
            {**self.columns, **AUDIT_COLUMNS},
            unit="batch_id",
            month_of=self.month_of,
            description=f"Every record of {self.file_name} that a batch brought, typed and stamped.",
        )


# Source schemas: the columns in file order, with their bronze types.
ARTICLES = Source(
    "articles",
    "articles.csv",
    {
        "article_id": "bigint",
        "product_code": "bigint",
        "prod_name": "string",
        "product_type_no": "int",
        "product_type_name": "string",
        "product_group_name": "string",
        "graphical_appearance_no": "int",
        "graphical_appearance_name": "string",
        "colour_group_code": "int",
        "colour_group_name": "string",
        "perceived_colour_value_id": "int",
        "perceived_colour_value_name": "string",
        "perceived_colour_master_id": "int",
        "perceived_colour_master_name": "string",
        "department_no": "int",
        "department_name": "string",
        "index_code": "string",
        "index_name": "string",
        "index_group_no": "int",
        "index_group_name": "string",
        "section_no": "int",
        "section_name": "string",
        "garment_group_no": "int",
        "garment_group_name": "string",
        "detail_desc": "string",
    },
    strict=True,
    key="article_id",
)
CUSTOMERS = Source(
    "customers",
    "customers.csv",
    {
        "customer_id": "string",
        "fn": "int",
        "active": "int",
        "club_member_status": "string",
        "fashion_news_frequency": "string",
        "age": "int",
        "postal_code": "string",
    },
    strict=False,
    key="customer_id",
)
TRANSACTIONS = Source(
    "transactions",
    "transactions_train.csv",
    {
        "t_dat": "date",
        "customer_id": "string",
        "article_id": "bigint",
        "price": PRICE,
        "sales_channel_id": "int",
    },
    strict=True,
    month_of="t_dat",
)
SOURCES = (ARTICLES, CUSTOMERS, TRANSACTIONS)

# Dimensions retain the audit columns so that a load can tell whether an incoming row is newer without rereading history.
DIM_ARTICLE = TableSpec(
    "silver.dim_article",
    {
        **ARTICLES.bronze.columns,
        "is_ladieswear": "boolean",
        "is_menswear": "boolean",
        "is_kids": "boolean",
        "color_family": "string",
    },
    key=("article_id",),
    bucketed=True,
    upkeep=tuple(AUDIT_COLUMNS),
    description="The current version of each article, with audience flags.",
)
DIM_CUSTOMER = TableSpec(
    "silver.dim_customer",
    {
        **CUSTOMERS.bronze.columns,
        "age_band": "string",
        "is_active_customer": "boolean",
        "is_fn_flag_present": "boolean",
    },
    key=("customer_id",),
    bucketed=True,
    upkeep=tuple(AUDIT_COLUMNS),
    description="The current version of each customer, with age band and flags.",
)
DIM_DATE = TableSpec(
    "silver.dim_date",
    {
        "date_day": "date",
        "date_year": "int",
        "date_month": "int",
        "date_day_of_month": "int",
        "date_day_of_week": "int",
        "week_of_year": "int",
    },
    key=("date_day",),
    description="Every day that a loaded batch spans.",
)
SALES_FACT = TableSpec(
    "silver.fact_sales_line",
    {
        "sale_date": "date",
        "customer_id": "string",
        "article_id": "bigint",
        "price": PRICE,
        "sales_channel_id": "int",
        **AUDIT_COLUMNS,
    },
    unit="batch_id",
    month_of="sale_date",
    description="One row per piece sold.",
)

PAIR_KEY = ("customer_id", "article_id")
# priced_cnt counts the lines with a non-null price, so that incrementally merged averages match a full recompute.
# Bucketing by the full key would spread a customer's rows across buckets and store the long id again in each one.
PAIR_TOTALS = TableSpec(
    "silver.fact_customer_article_stats",
    {
        "customer_id": "string",
        "article_id": "bigint",
        "first_purchase_date": "date",
        "last_purchase_date": "date",
        "purchase_cnt": "bigint",
        "total_revenue": AMOUNT,
        "avg_price": PRICE,
        "priced_cnt": "bigint",
    },
    key=PAIR_KEY,
    bucketed=True,
    bucket_by=("customer_id",),
    upkeep=("priced_cnt",),
    description="What each customer has bought of each article, over all time.",
)

DAILY_CHANNEL = TableSpec(
    "mart.sales_daily_channel",
    {
        "sale_date": "date",
        "sales_channel_id": "int",
        "revenue": AMOUNT,
        "items_sold": "bigint",
        "buyers_cnt": "bigint",
        "avg_item_price": PRICE,
    },
    key=("sale_date", "sales_channel_id"),
    month_of="sale_date",
    description="Sales per day and channel.",
)
MONTHLY_CATEGORY = TableSpec(
    "mart.sales_monthly_category",
    {
        "sale_month": "date",
        "category": "string",
        "revenue": AMOUNT,
        "items_sold": "bigint",
        "buyers_cnt": "bigint",
        "active_sku_cnt": "bigint",
    },
    key=("sale_month", "category"),
    month_of="sale_month",
    monthly=True,
    description="Sales of known articles per month and category.",
)
SEGMENT_MONTHLY = TableSpec(
    "mart.customer_segment_monthly",
    {
        "sale_month": "date",
        "customer_segment": "string",
        "revenue": AMOUNT,
        "buyers_cnt": "bigint",
        "purchase_lines_cnt": "bigint",
        "revenue_per_buyer": AMOUNT,
        "avg_item_price": PRICE,
    },
    key=("sale_month", "customer_segment"),
    month_of="sale_month",
    monthly=True,
    description="Sales to known customers per month and club status.",
)
REPEAT_CATEGORY = TableSpec(
    "mart.repeat_purchase_category",
    {
        "category": "string",
        "repeat_pairs_cnt": "bigint",
        "repeat_customers_cnt": "bigint",
        "avg_purchase_cnt": PRICE,
        "repeat_revenue": AMOUNT,
    },
    key=("category",),
    description="Articles that one customer bought more than once, per category.",
)
RFM_MONTHLY = TableSpec(
    "mart.customer_rfm_monthly",
    {
        "customer_id": "string",
        "snapshot_month": "date",
        "recency_days": "int",
        "frequency_365d": "bigint",
        "monetary_365d": AMOUNT,
        "rfm_segment": "string",
    },
    key=("customer_id", "snapshot_month"),
    month_of="snapshot_month",
    monthly=True,
    sliced=True,
    description="Each customer's trailing 365 days at every month end.",
)

SILVER_TABLES = (DIM_ARTICLE, DIM_CUSTOMER, DIM_DATE, SALES_FACT, PAIR_TOTALS)
MART_TABLES = (
    DAILY_CHANNEL,
    MONTHLY_CATEGORY,
    SEGMENT_MONTHLY,
    REPEAT_CATEGORY,
    RFM_MONTHLY,
)
ALL_TABLES = (*(source.bronze for source in SOURCES), *SILVER_TABLES, *MART_TABLES)

# Business glossary for the mart columns. A column name has the same meaning in every table.
COLUMN_DESCRIPTIONS = {
    "sale_date": "The day of sale.",
    "sale_month": "The month of sale, as its first day.",
    "snapshot_month": "The month end.",
    "sales_channel_id": "The sales channel.",
    "category": "The product group.",
    "customer_id": "The customer.",
    "customer_segment": "The club status.",
    "revenue": "The revenue.",
    "items_sold": "The pieces sold.",
    "purchase_lines_cnt": "The purchase lines.",
    "buyers_cnt": "The buyers.",
    "active_sku_cnt": "The different articles sold.",
    "avg_item_price": "The average price.",
    "revenue_per_buyer": "The revenue per buyer.",
    "repeat_pairs_cnt": "The repeat purchases.",
    "repeat_customers_cnt": "The repeat buyers.",
    "avg_purchase_cnt": "The repeat frequency.",
    "repeat_revenue": "The repeat revenue.",
    "recency_days": "The days since the last purchase.",
    "frequency_365d": "The yearly purchases.",
    "monetary_365d": "The yearly spend.",
    "rfm_segment": "The RFM segment.",
}
