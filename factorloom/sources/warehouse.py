"""Warehouse layout: the location of each table, export, report and model that the library writes."""

from dataclasses import dataclass, replace

from factorloom.functions.dates import parse_compact_date, utc_date
from factorloom.sources import schemas
from factorloom.sources.folders import Folder
from factorloom.sources.tables import Period, Table


@dataclass(frozen=True)
class Warehouse:
    """The catalog of all tables stored under one root folder.

    Partitions are daily by default because an upsert rewrites every affected partition. Monthly partitions
    produce fewer files and suit a warehouse whose tables are only overwritten or appended to.
    """

    root: Folder
    period: Period = Period.DAY

    @property
    def index_bars(self) -> Table:
        return self._table("index_bars", schemas.INDEX_BARS)

    @property
    def fund_bars(self) -> Table:
        """Fund bars, which keep ``trade_date`` as the data source's ``yyyyMMdd`` string."""
        date_expr = parse_compact_date("trade_date")
        return self._table(
            "fund_bars",
            schemas.FUND_BARS,
            date=date_expr,
            followers=("factors", "scores"),
        )

    @property
    def adjusted_fund_bars(self) -> Table:
        return self._table("adjusted_fund_bars", schemas.ADJUSTED_BARS)

    @property
    def stock_bars(self) -> Table:
        return self._table("stock_bars", schemas.STOCK_BARS, followers=("loss_ratios",))

    @property
    def loss_ratios(self) -> Table:
        return self._table(
            "loss_ratios", schemas.LOSS_RATIOS, keys=("etf_code", "trade_date")
        )

    @property
    def factors(self) -> Table:
        return self._table("factors", schemas.FACTORS)

    @property
    def factors_with_loss(self) -> Table:
        return self._table(
            "factors_with_loss", {**schemas.FACTORS, "loss_ratio": "double"}
        )

    @property
    def ics(self) -> Table:
        return self._table("ics", schemas.ICS, keys=(*schemas.KEY_COLUMNS, "factor"))

    @property
    def scores(self) -> Table:
        return self._table("scores", schemas.SCORES)

    @property
    def signals(self) -> Table:
        return self._table("signals", schemas.SIGNALS)

    @property
    def arrived_scores(self) -> Table:
        return self._table(
            "arrived_scores", schemas.SCORES, followers=("long_signals",)
        )

    @property
    def long_signals(self) -> Table:
        return self._table("long_signals", schemas.LONG_SIGNALS)

    @property
    def load_marks(self) -> Table:
        return self._table(
            "load_marks", schemas.LOAD_WATERMARKS, keys=("ts_code",), buckets=64
        )

    @property
    def arrivals(self) -> Table:
        keys = ("seq_id", "fetched_at")
        date_expr = utc_date("fetched_at")
        return self._table(
            "arrivals",
            schemas.ARRIVALS,
            keys=keys,
            date=date_expr,
            followers=("hourly_arrivals",),
        )

    @property
    def hourly_arrivals(self) -> Table:
        keys = ("hour_start",)
        date_expr = utc_date("hour_start")
        return self._table(
            "hourly_arrivals", schemas.HOURLY_ARRIVALS, keys=keys, date=date_expr
        )

    def export(self, name: str) -> Folder:
        return self.root / "exports" / name

    def report(self, name: str) -> Folder:
        return self.root / "reports" / name

    def model(self, name: str) -> Folder:
        return self.root / "models" / name

    def accepted(self, name: str) -> Folder:
        return self.root / "accepted" / name

    def quarantine(self, name: str) -> Folder:
        return self.root / "quarantine" / name

    def progress(self, job_name: str) -> Folder:
        return self.root / "progress" / job_name

    def _table(self, name: str, schema: schemas.Schema, **overrides) -> Table:
        return replace(Table(self.root / name, schema, period=self.period), **overrides)
