"""Shared business dates, cleaned inputs and temporary warehouses for the predefined queries."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from factorloom.operators.factors import build_factor_table
from factorloom.operators.groups import Groups
from factorloom.operators.panel import (
    clean_panel_by_date,
    clean_panel,
    clean_panel_by_code,
    parse_panel,
)
from factorloom.session import apply_task_size_defaults
from factorloom.sources.market import Market
from factorloom.sources.scratch import scratch_folder
from factorloom.sources.tables import Period
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AS_OF = dt.date(2025, 6, 27)
PREVIOUS_LOAD_DATE = dt.date(2025, 6, 18)
HOLDOUT_START_DATE = dt.date(2025, 4, 1)


class Inputs(Market):
    """Market data source with readers for the panels that most queries use."""

    def typed(self, name: str) -> DataFrame:
        """Read and parse a panel without deduplicating it, for operations that duplicates don't affect."""
        return parse_panel(self.read(name))

    def panel(self, name: str) -> DataFrame:
        """Read a cleaned panel for aggregations and joins on code and date."""
        return clean_panel(self.read(name))

    def series(self, name: str) -> DataFrame:
        """Read a cleaned panel for window functions partitioned by instrument."""
        return clean_panel_by_code(self.read(name))

    def cross_sections(self, name: str) -> tuple[DataFrame, Groups]:
        """Read a cleaned panel along with its date group sizes, for per-date ranks and quantiles."""
        return clean_panel_by_date(self.read(name))

    def factors(self) -> DataFrame:
        """Build the factor table from the fund bars."""
        return build_factor_table(self.series("fund_bars"))

    def scores(self) -> DataFrame:
        """Read the external model's scores as a cleaned panel."""
        return self.panel("outside_scores")

    def new_warehouse(self, granularity: Period = Period.DAY) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, which is deleted on application exit."""
        apply_task_size_defaults(self.spark)
        root = scratch_folder(self.spark, "warehouse")
        log.info("writing to %s", root.path)
        return Warehouse(root, granularity)
