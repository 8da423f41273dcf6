"""Keep the sales fact and its customer-article totals consistent without a transaction.

The fact is always written first, and each unit (a batch) is classified as new or replayed based on the fact's
contents before that write. New units are added to the totals incrementally. For replayed units, the pairs in both the
old and new lines are recomputed, which is idempotent. A load that failed at any point, or skipped the totals, can
therefore be recovered by rerunning it. Writes can also defer the totals update: the affected pairs are recorded as
pending, and a single rewrite of the totals then covers any number of deferred writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.model import PAIR_KEY, PAIR_TOTALS, SALES_FACT, TableSpec
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.silver import sales_in_months
from tillhouse.plans.totals import (
    lagging_totals,
    merge_replay,
    merge_totals,
    pair_totals,
    summarize_repairs_by_prefix,
    replay_changes,
    union_replay_inputs,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import MonthFilter
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FactWriteResult:
    """The units that a fact write added (``new``) and overwrote (``replayed``)."""

    new: list[str]
    replayed: list[str]


class Ledger:
    """Maintains the sales fact and totals. ``pending`` holds the pairs to recompute and may contain duplicates."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._unit = SALES_FACT.unit
        self.fact = warehouse.table(SALES_FACT)
        self.totals = warehouse.table(PAIR_TOTALS)
        columns = {name: SALES_FACT.columns[name] for name in (*PAIR_KEY, self._unit)}
        self.pending = warehouse.table(
            TableSpec(f"{PAIR_TOTALS.name}_pending", columns, unit=self._unit)
        )

    def backfill(self, sales: DataFrame) -> None:
        """Overwrite the fact with ``sales`` and rebuild the totals from it."""
        run_concurrently(
            self.fact.spark,
            partial(self.fact.replace, sales, is_copy=True),
            partial(self.totals.rebuild, sales, pair_totals),
        )

    def load(
        self, sales: DataFrame, units: Sequence[str], months: MonthFilter = None
    ) -> FactWriteResult:
        """Write the fact, then update the totals."""
        write_result = self.write_fact(sales, units, months)
        self.update_totals(write_result)
        return write_result

    def write_fact(
        self,
        sales: DataFrame,
        units: Sequence[str],
        months: MonthFilter = None,
        defer: bool = False,
    ) -> FactWriteResult:
        """Overwrite the given units in the fact with their lines from ``sales``, optionally limited to ``months``.

        With ``defer``, the totals update is left to ``catch_up``.
        """
        sales_lines = sales.filter(col(self._unit).isin(list(units)))
        if months is not None:
            sales_lines = sales_in_months(sales_lines, months)
        existing_units = self.fact.units()
        replayed_units = [unit for unit in units if unit in existing_units]
        pending_units = list(units) if defer else replayed_units
        if pending_units and self.totals.has_partitions():
            # The overwrite below deletes lines that are no longer in the batch, so persist their pairs first.
            old_lines = self.fact.read(replayed_units)
            new_lines = sales_lines.filter(col(self._unit).isin(pending_units))
            affected_pairs = self.pending.spec.conform(old_lines).unionByName(
                self.pending.spec.conform(new_lines)
            )
            self.pending.append(affected_pairs.dropna())
        self.fact.replace(sales_lines, units, months, is_copy=True)
        return FactWriteResult(
            [unit for unit in units if unit not in existing_units], replayed_units
        )

    def update_totals(self, write_result: FactWriteResult) -> None:
        """Merge new units and recompute replayed ones in a single write. Call once per ``write_fact``."""
        if not (self.totals.has_partitions() and self.totals.is_intact()):
            self.totals.rebuild(self.fact.read(), pair_totals)
            return
        new_lines = self.fact.read(write_result.new)
        if write_result.replayed:
            all_lines = self.fact.read()
            affected_pairs = self.pending.read(write_result.replayed)
            self.totals.merge(
                union_replay_inputs(all_lines, new_lines, affected_pairs),
                merge_replay,
                sized_like=union_by_name([new_lines, affected_pairs]),
                reduce=replay_changes,
                keyed_like=all_lines,
            )
            self.pending.clear(write_result.replayed)
        elif write_result.new:
            self.totals.merge(new_lines, merge_totals, reduce=pair_totals)

    def catch_up(self) -> None:
        """Recompute only the pairs affected by deferred or interrupted writes."""
        pending_units = self.pending.read().select(self._unit).distinct().collect()
        self.update_totals(FactWriteResult([], [unit for (unit,) in pending_units]))

    def repair(self, prefix_length: int = 2) -> DataFrame:
        """Run ``catch_up`` and summarize the changes by customer ID prefix."""
        snapshot = self.totals.snapshot()
        self.catch_up()
        before, after = (
            PAIR_TOTALS.for_readers(table.scan_buckets())
            for table in (snapshot, self.totals)
        )
        return summarize_repairs_by_prefix(before, after, prefix_length)

    def recount(self, customer_prefix: str = "") -> None:
        """Recompute the totals from the fact for customer IDs starting with ``customer_prefix`` (all by default)."""
        matches_prefix = col("customer_id").startswith(customer_prefix)
        recomputed_totals = pair_totals(self.fact.read().filter(matches_prefix))
        self.totals.merge(
            recomputed_totals,
            lambda existing, updates: merge_totals(
                existing.filter(~matches_prefix), updates
            ),
        )

    def lagging_pairs(self) -> DataFrame:
        """Return the pairs whose totals do not yet include all of their fact lines."""
        return lagging_totals(
            self.totals.scan_buckets(),
            self.totals.aligned(self.fact.read(), pair_totals),
        )
