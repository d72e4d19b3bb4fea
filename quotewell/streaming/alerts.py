"""Alerts for large price moves, raised once per threshold crossing and corrected when late data arrives."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.prices import percent_change, filter_valid_prices
from quotewell.functions.times import HOUR
from quotewell.operators.asof import Lookup, series_with_lookups
from quotewell.operators.sequences import with_previous
from quotewell.streaming.job import StreamJob
from quotewell.streaming.lookback import HourIndex
from quotewell.streaming.received import open_received_prices_table


class MoveAlerts(StreamJob):
    """Maintains an alert for each price whose change over `horizon` newly reaches `threshold_pct`, up or down."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        threshold_pct: float = 5.0,
        horizon: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, destination)
        self.threshold_pct = threshold_pct
        self.horizon = horizon
        self.index = HourIndex(
            open_received_prices_table(spark, destination),
            [horizon],
            uses_previous_row=True,
        )
        self.alerts = self.keyed_table(
            "alerts",
            "coin_name string, ts timestamp, direction string, price_usd double, change_pct double",
            ["coin_name", "ts"],
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        prices, span = self.index.receive(filter_valid_prices(batch), load_id)
        if not span:
            return
        series = series_with_lookups(prices, [Lookup("old", -self.horizon)])
        change_pct = percent_change(F.col("price_usd"), F.col("old_price"))
        direction = F.when(change_pct >= self.threshold_pct, "up").when(
            change_pct <= -self.threshold_pct, "down"
        )
        price_changes = series.rows.withColumns(
            {"change_pct": change_pct, "direction": direction}
        )
        candidates = with_previous(
            replace(series, rows=price_changes), "direction"
        ).filter("affected")
        no_alert = F.isnull("direction") | F.equal_null(
            "direction", "previous_direction"
        )
        self.alerts.upsert(candidates, load_id, span, remove=no_alert)

    def read(self) -> DataFrame:
        return self.alerts.read()
