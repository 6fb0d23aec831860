"""Run context: the frozen settings one run of a job works under.

Every job reads the clock, the user and the site-specific codes from here, as
literals, so that a run is reproducible and no operator calls the wall clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction sources whose cost lines carry a purchase-order header id in
# system_reference2 (receipts and inventory postings against an order).
PO_SOURCES = (
    "PO RECEIPT",
    "PO RECEIPT PRICE ADJ",
    "PO RECEIPT NRTAX",
    "PO RECEIPT NRTAX PRICE ADJ",
    "CSE_PO_RECEIPT",
    "CSE_PO_RECEIPT_DEPR",
    "CSE_INV_PO",
    "CSE_INV_WITH_ACCOUNTS",
    "CSE_INV_WITHOUT_ACCOUNTS",
)

DEFAULT_AS_OF = dt.datetime(2025, 3, 6, 14, 35, 9)


@dataclass(frozen=True)
class RunContext:
    """Settings of one run. Defaults are the ones the posting jobs use."""

    as_of: dt.datetime = DEFAULT_AS_OF
    user_id: int = 0
    task_number: str = "14001-WCP"
    provision_source: str = "Warranty Provision"
    provision_type: str = "Reserve"
    provision_lookup_type: str = "WARRANTY_PRJ_TYPES"
    cost_source: str = "Warranty Cost"
    cost_types: str = "Warranty Charge|Warranty Offset"
    cost_lookup_type: str = "WARRANTY_CST_TYPES"
    excluded_invoice_source: str = "LEGACY AR CONVERSION"
    language: str = "US"
    product_line_category: str = "Product Line"
    po_sources: tuple[str, ...] = field(default=PO_SOURCES)
    halt_on_first_error: bool = False

    def with_(self, **changes) -> "RunContext":
        return replace(self, **changes)

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    def as_of_col(self) -> Column:
        """The run time as a TIMESTAMP_NTZ literal."""
        return F.lit(self.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def midnight_col(self) -> Column:
        """Midnight of the run day as a TIMESTAMP_NTZ literal."""
        return F.lit(self.today.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")

    def today_col(self) -> Column:
        return F.lit(self.today.isoformat()).cast("date")

    def batch_name(self, source: str) -> str:
        """One batch name per run and source, taken from the run time."""
        return f"{source}_{self.as_of.strftime('%Y-%m-%d %H:%M:%S')}"

    def cost_type_pair(self) -> tuple[str, str]:
        """The first two non-empty tokens of the cost type list.

        A list with fewer than two tokens would give the offsetting leg no
        expenditure type, so it is rejected.
        """
        import re

        tokens = [t for t in re.split(r"[_|]", self.cost_types) if t]
        if len(tokens) < 2:
            raise ValueError(
                f"cost_types needs two expenditure types separated by '|' or '_', got {self.cost_types!r}"
            )
        return tokens[0], tokens[1]
