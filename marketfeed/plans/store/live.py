"""Dashboard queries over the live streaming sink tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketfeed.plans.store.layout import PredictionsTable, TradesTable
from marketfeed.plans.store.lookups import (
    MAX_PAGE_SIZE,
    get_first_page,
    summarize_forecasts,
    get_latest_forecasts,
    get_trades_by_symbol,
    get_trades_by_partition_key,
)
from marketfeed.plans.store.quality import build_health_report
from marketfeed.plans.store.summary import get_summary_for_day


@dataclass(frozen=True)
class LiveLookups:
    """Live table lookups. Date lookups scan one partition; symbol lookups raise `NotFound` if no rows match."""

    trades_table: TradesTable
    predictions_table: PredictionsTable

    def page(self, limit: int = MAX_PAGE_SIZE) -> DataFrame:
        """Return the first page of trades ordered by ID, up to 1000 rows."""
        return get_first_page(self.trades_table.read(), limit)

    def trades(self, symbol: str, date: str | None = None) -> DataFrame:
        """Return the trades for a symbol, optionally filtered by date."""
        if date is None:
            return get_trades_by_symbol(self.trades_table.read(), symbol, required=True)
        return get_trades_by_partition_key(
            self.trades_table.under_date(date), symbol, date, required=True
        ).orderBy("row_no")

    def summary(self, symbol: str, date: str) -> DataFrame:
        """Return the trade summary for a symbol and date."""
        return get_summary_for_day(
            self.trades_table.under_date(date), symbol, date, required=True
        )

    def symbols(self) -> DataFrame:
        """List the symbols that have forecasts."""
        return summarize_forecasts(self.predictions_table.read())

    def forecasts(self, symbol: str | None = None) -> DataFrame:
        """Return a symbol's 50 latest forecasts, newest first, or all forecasts if no symbol is given."""
        forecasts = self.predictions_table.read(symbol)
        return (
            forecasts
            if symbol is None
            else get_latest_forecasts(forecasts, symbol, required=True).orderBy(
                "recency"
            )
        )

    def health(self) -> DataFrame:
        """Report whether each table is readable and non-empty.

        Only file footers are read, so superseded forecasts are still counted until their batch is compacted.
        """
        row_counters = {
            "trades": lambda: self.trades_table.read().count(),
            "predictions": lambda: self.predictions_table.unmerged().count(),
        }
        return build_health_report(self.trades_table.spark, row_counters)
