"""Streaming inference on incoming prices with a saved direction model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.prices import filter_valid_prices
from quotewell.functions.times import MICROSECOND, shift_timestamp
from quotewell.models.direction import FEATURE_SPANS, DirectionModel, with_features
from quotewell.operators.extent import time_extent
from quotewell.plans.upkeep import downsample_old_prices
from quotewell.sources.spans import Span
from quotewell.streaming.job import SEED, StreamJob
from quotewell.streaming.lookback import HourIndex
from quotewell.streaming.received import open_received_prices_table


class DirectionScores(StreamJob):
    """Scores every streamed price, and rescores rows whose features are changed by late-arriving prices.

    `history` holds prices that predate the stream. They are used for features, and only later rows are scored.
    If `scored_from` is set, streamed rows before that time are likewise used only for features.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        model_path: str,
        history: DataFrame | None = None,
        scored_from: Column | None = None,
    ) -> None:
        super().__init__(spark, destination)
        self.model = DirectionModel.load(spark, model_path)
        self.history = history
        self.prices = open_received_prices_table(spark, destination)
        self.index = HourIndex(self.prices, FEATURE_SPANS.values())
        self.scores = self.keyed_table(
            "scores",
            "coin_name string, ts timestamp, p_up double, predicted_up boolean",
            ["coin_name", "ts"],
        )
        self.scored_from = scored_from

    def prepare(self) -> None:
        if self.history is not None and not self.index.hours.has_finished(SEED):
            # Beyond the longest lookback, features need only each coin's last price.
            self.prices.insert(
                downsample_old_prices(
                    filter_valid_prices(self.history), max(FEATURE_SPANS.values())
                ),
                SEED,
            )
            self.index.update(SEED)
        if self.scored_from is None:
            seed_prices = self.prices.read_added(
                SEED, None if self.prices.has_finished(SEED) else Span()
            )
            self.scored_from = shift_timestamp(
                time_extent(seed_prices).last, MICROSECOND
            )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        rows, span = self.index.receive(filter_valid_prices(batch), load_id)
        if not span:
            return
        should_score = self.scored_from.isNull() | (F.col("ts") >= self.scored_from)
        features = with_features(rows).filter(F.col("affected") & should_score)
        self.scores.upsert(self.model.score(features), load_id, span)

    def read(self) -> DataFrame:
        return self.scores.read()
