"""Registry of warehouse data-quality checks, and the audit job that runs them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from tillhouse.jobs.ledger import Ledger
from tillhouse.model import (
    ALL_TABLES,
    DAILY_CHANNEL,
    MART_TABLES,
    MONTHLY_CATEGORY,
    SEGMENT_MONTHLY,
    TableSpec,
)
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans import duplicates, quality
from tillhouse.plans.publication import build_publication_report
from tillhouse.plans.semantic import declared_models
from tillhouse.plans.star import StoredStarSchema
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class QualityCheck:
    """A data-quality check: ``findings`` computes the result rows, and the SQL predicate ``violation`` flags failures."""

    findings: Callable[[Warehouse], DataFrame]
    violation: str = "true"


def broken_keys(warehouse: Warehouse) -> DataFrame:
    """Return the duplicate key values, as JSON, of every table that declares a key."""

    def read_candidates(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        return (
            table.scan_buckets()
            if spec.bucketed
            else duplicates.find_duplicate_candidates(table.read(), spec.key)
        )

    return union_by_name(
        duplicates.repeated_keys(read_candidates(spec), spec.key).select(
            lit(spec.name).alias("table_name"),
            to_json(struct(*spec.key)).alias("key"),
            "row_cnt",
        )
        for spec in ALL_TABLES
        if spec.key
    )


def marts_published(warehouse: Warehouse, models: DataFrame | None = None) -> DataFrame:
    """Validate the stored marts against semantic models, defaulting to the marts' declared models."""
    tables = [warehouse.table(spec) for spec in MART_TABLES]
    stored_marts = {
        table.spec.name: table.read_as_stored() for table in tables if table.exists()
    }
    return build_publication_report(
        declared_models(warehouse.spark) if models is None else models, stored_marts
    )


def mart_revenue(warehouse: Warehouse) -> DataFrame:
    """Reconcile monthly revenue between the sales fact and the three stored sales marts."""
    mart_dfs = [
        warehouse.table(spec).read()
        for spec in (DAILY_CHANNEL, MONTHLY_CATEGORY, SEGMENT_MONTHLY)
    ]
    return quality.reconcile_revenue(StoredStarSchema(warehouse), *mart_dfs)


CHECKS = {
    "batches-complete": QualityCheck(quality.batch_completeness, "NOT is_complete"),
    "nulls": QualityCheck(quality.bronze_null_counts, "is_violation"),
    "dimension-keys": QualityCheck(duplicates.repeated_dimension_keys, "is_conflict"),
    # Identical lines within one batch are additional units sold, so only cross-batch duplicates are violations.
    "sales-grain": QualityCheck(
        lambda warehouse: duplicates.find_duplicate_sales(
            StoredStarSchema(warehouse).sales
        ),
        "batch_cnt > 1",
    ),
    "double-loaded": QualityCheck(
        lambda warehouse: duplicates.double_loaded(StoredStarSchema(warehouse).sales)
    ),
    "references": QualityCheck(
        lambda warehouse: quality.count_foreign_key_violations(
            StoredStarSchema(warehouse)
        ),
        "orphan_lines > 0",
    ),
    "lagging-totals": QualityCheck(lambda warehouse: Ledger(warehouse).lagging_pairs()),
    "table-keys": QualityCheck(broken_keys),
    "marts-published": QualityCheck(
        marts_published,
        "NOT is_published OR missing_columns > 0 OR repeated_keys > 0 OR null_segments > 0",
    ),
    "mart-revenue": QualityCheck(mart_revenue, "NOT is_balanced"),
}


def audit(
    warehouse: Warehouse, check_names: Collection[str] = tuple(CHECKS)
) -> DataFrame:
    """Run the named checks concurrently and return the number of ``violations`` for each."""

    def count_violations(name: str) -> tuple[str, int]:
        return (
            name,
            CHECKS[name].findings(warehouse).filter(CHECKS[name].violation).count(),
        )

    violation_counts = run_concurrently(
        warehouse.spark, *(partial(count_violations, name) for name in check_names)
    )
    return create_local_dataframe(
        warehouse.spark, violation_counts, "check_name string, violations bigint"
    )
