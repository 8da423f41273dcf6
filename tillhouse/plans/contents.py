"""Summaries of table contents, used to check the effect of a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    input_file_name,
    least,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tillhouse.functions.dates import in_months
from tillhouse.functions.money import sum_money_or_zero
from tillhouse.model import (
    AMOUNT,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    PAIR_TOTALS,
    SALES_FACT,
    TableSpec,
)
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.star import StarSchema
from tillhouse.session import create_local_dataframe

_FILE_COLUMN = "_file"


def summarize_silver(star: StarSchema) -> DataFrame:
    """Return row counts and monetary totals per silver table and ``label`` (category, club status or month)."""

    def select_label_and_amount(
        spec: TableSpec, df: DataFrame, label_col: str, amount: Column
    ) -> DataFrame:
        label_text = col(label_col).cast("string")
        return df.select(
            lit(spec.name.partition(".")[2]).alias("table_name"),
            (
                label_text.substr(1, 7)
                if spec.columns[label_col] == "date"
                else label_text
            ).alias("label"),
            amount.cast(AMOUNT).alias("money"),
        )

    tables = [
        select_label_and_amount(
            DIM_ARTICLE, star.articles, "product_group_name", lit(None)
        ),
        select_label_and_amount(
            DIM_CUSTOMER, star.customers, "club_member_status", lit(None)
        ),
        select_label_and_amount(DIM_DATE, star.calendar, "date_day", lit(None)),
        select_label_and_amount(SALES_FACT, star.sales, "sale_date", col("price")),
        select_label_and_amount(
            PAIR_TOTALS, star.totals, "last_purchase_date", col("total_revenue")
        ),
    ]
    agg_exprs = count("*").alias("row_count"), sum_money_or_zero("money").alias(
        "money_total"
    )
    return union_by_name(tables).groupBy("table_name", "label").agg(*agg_exprs)


def count_catalog_rows(
    spark: SparkSession, specs: Sequence[TableSpec], prefix: str, month: date
) -> DataFrame:
    """Count each table's rows through the catalog, both in total and, for dated tables, in ``month``."""
    tagged_dfs = []
    for spec in specs:
        df = spark.table(prefix + spec.name)
        table_name = lit(spec.name).alias("table_name")
        tagged_dfs.append(df.select(table_name, lit(False).alias("in_month")))
        if spec.month_of:
            tagged_dfs.append(
                df.filter(in_months(spec.month_of, [month])).select(
                    table_name, lit(True).alias("in_month")
                )
            )
    agg_exprs = count_if(~col("in_month")).alias("row_count"), count_if(
        "in_month"
    ).alias("month_rows")
    all_tables = create_local_dataframe(
        spark,
        [(spec.name, bool(spec.month_of)) for spec in specs],
        "table_name string, dated boolean",
    )
    counts = all_tables.join(
        union_by_name(tagged_dfs).groupBy("table_name").agg(*agg_exprs),
        "table_name",
        "left",
    ).fillna(0)
    return counts.select(
        "table_name",
        "row_count",
        when(col("dated"), col("month_rows")).alias("month_rows"),
    )


def with_file_path(df: DataFrame) -> DataFrame:
    """Add a column with the path of each row's data file."""
    return df.withColumn(_FILE_COLUMN, input_file_name())


def _row_digests(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Hash the rows of both snapshots into ``digest``. Files are immutable, so files present in both are not hashed."""
    row_struct = struct(*before.drop(_FILE_COLUMN).columns)
    digest = unhex(
        sha2(
            to_json(row_struct, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}),
            256,
        )
    )
    old_files, new_files = (
        df.select(_FILE_COLUMN).distinct() for df in (before, after)
    )
    unchanged_files = (
        old_files.join(new_files, _FILE_COLUMN)
        .filter(col(_FILE_COLUMN) != "")
        .withColumn("_stayed", lit(True))
    )
    combined = union_by_name(
        [before.withColumn("is_old", lit(True)), after.withColumn("is_old", lit(False))]
    )
    return combined.join(broadcast(unchanged_files), _FILE_COLUMN, "left").select(
        lit(table_name).alias("table_name"),
        "is_old",
        when(col("_stayed").isNull(), digest).alias("digest"),
    )


def count_row_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row counts before and after, and the rows removed and added, including duplicates.

    Both snapshots must have the column added by ``with_file_path``.
    """
    digests = union_by_name(
        _row_digests(name, df, after[name]) for name, df in before.items()
    )
    digest_counts = digests.groupBy("table_name", "digest").agg(
        count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new")
    )
    changes = digest_counts.groupBy("table_name").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        F.sum(col("old") - least("old", "new")).alias("removed_rows"),
        F.sum(col("new") - least("old", "new")).alias("added_rows"),
    )
    all_tables = create_local_dataframe(
        digests.sparkSession, [[name] for name in before], "table_name string"
    )
    return all_tables.join(changes, "table_name", "left").fillna(0)
