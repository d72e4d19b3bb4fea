"""Market-adjusted hourly anomaly scores for each coin.

Each coin's hourly log return is modelled as its beta times the market return, the median across all coins.
The residual is standardized by the coin's own residual volatility. Medians and clipped returns keep the
baseline robust to the anomalies being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.prices import is_valid_price
from quotewell.functions.times import HOUR, period_index, period_start
from quotewell.workspace import checkpoint_dataframe

ANOMALY_THRESHOLD = 6.0

# Converts the median absolute deviation (MAD) of Gaussian noise to its standard deviation.
_MAD_TO_STDDEV = 1.4826

# Lower bound on the noise estimate, since quotes have only about six significant digits.
_MIN_NOISE = 1e-4

# Distances from the median close: a coin is pegged if half its closes are within the first, and depegged at the second.
_PEGGED_WITHIN, _OFF_PEG = 0.002, 0.01

# When estimating beta, returns are clipped at this multiple of their median absolute value.
_CLIP = 5

# Minimum returns needed to estimate a coin's own noise, and minimum coins needed for a market return.
MIN_RETURNS, MIN_MARKET = 12, 3

# Coins with too little history fall back to this quantile of the established coins' noise.
_COLD_START_QUANTILE = 0.9


def score_hourly_anomalies(
    prices: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    min_returns: int = MIN_RETURNS,
    min_market: int = MIN_MARKET,
) -> DataFrame:
    """Return a `score` and `finding` for each coin and hour with prices, flagging scores of at least `threshold`.

    `feed_fault` marks an hour with mostly invalid prices, a stale price for a coin that normally moves, or a
    spike that reverts immediately. `broken_peg` marks a pegged coin trading off its peg, and
    `abnormal_move` any other move that the market does not explain.

    Coins with fewer than `min_returns` returns are scored against the pooled noise of the others. Hours with
    fewer than `min_market` coins get no market adjustment. An unflagged hour is `normal` only if it could be
    scored, and `unscored` if it has no noise estimate or no measurable price change.
    """
    hourly = _with_pooled_noise(
        _with_coin_baseline(
            _with_market_return(_hourly_returns(prices), min_market), min_returns
        )
    )
    window = Window.partitionBy("coin_name").orderBy("hour_start")
    noise = F.col("noise")
    residual = F.col("leftover")

    spike_score = F.when(
        F.abs(residual + F.lead("leftover").over(window)) < F.abs(residual) / 4,
        F.abs(residual) / noise,
    )
    reversal_score = F.when(
        F.abs(residual + F.lag("leftover").over(window)) < F.abs(residual) / 4,
        F.abs(residual) / noise,
    )
    fault_score = F.greatest(
        F.col("excursion") / noise,
        spike_score,
        reversal_score,
        2 * threshold * (1 - F.col("n_usable") / F.col("n_rows")),
        F.when(
            F.col("is_still") & noise.isNotNull(),
            2 * threshold * (1 - F.col("still_share")),
        ),
    )
    peg_score = F.when(
        F.col("is_pegged") & (F.col("off_median") >= _OFF_PEG),
        F.col("off_median") / noise,
    )
    scored = hourly.withColumns(
        {"fault": fault_score, "peg": peg_score, "move": F.abs(residual) / noise}
    )
    finding = (
        F.when(F.col("fault") >= threshold, "feed_fault")
        .when(F.col("peg") >= threshold, "broken_peg")
        .when(F.col("move") >= threshold, "abnormal_move")
        .when(noise.isNull() | (F.isnull("move") & (F.col("n_usable") < 2)), "unscored")
        .otherwise("normal")
    )
    return scored.select(
        "coin_name",
        "hour_start",
        "close_price",
        (100 * F.expm1("log_return")).alias("return_pct"),
        (100 * F.expm1("expected")).alias("expected_pct"),
        F.greatest("fault", "peg", "move").alias("score"),
        finding.alias("finding"),
    )


def _hourly_returns(prices: DataFrame) -> DataFrame:
    """Compute the log return since the previous close and the largest price excursion, per coin and hour."""
    price = F.when(is_valid_price(F.col("price_usd")), F.col("price_usd"))
    hourly = prices.groupBy(
        "coin_name", period_start("ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(price).alias("n_usable"),
        F.max_by(price, F.when(price.isNotNull(), F.col("ts"))).alias("close_price"),
        F.log(F.max(price)).alias("high"),
        F.log(F.min(price)).alias("low"),
    )
    preceding_window = (
        Window.partitionBy("coin_name")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    close = F.log("close_price")
    hour_index = period_index("hour_start", HOUR)
    prev_close = F.last(close, ignorenulls=True).over(preceding_window)
    overshoot = F.col("high") - F.greatest(close, prev_close)
    undershoot = F.least(close, prev_close) - F.col("low")
    return hourly.withColumns(
        {
            "log_return": close - prev_close,
            "n_hours": hour_index
            - F.max(F.when(close.isNotNull(), hour_index)).over(preceding_window),
            "excursion": F.greatest(overshoot, undershoot),
            "is_still": F.when(
                F.col("n_usable") > 1,
                (F.col("high") == F.col("low")) & (close == prev_close),
            ),
        }
    )


def _with_market_return(hourly: DataFrame, min_market: int) -> DataFrame:
    """Add the market return to rows whose return spans exactly one hour."""
    hourly = checkpoint_dataframe(hourly)
    market = (
        hourly.filter("n_hours = 1 AND log_return IS NOT NULL")
        .groupBy("hour_start")
        .agg(
            F.when(
                F.count("*") >= min_market, F.percentile_approx("log_return", 0.5)
            ).alias("market")
        )
    )
    return hourly.join(market, "hour_start", "left").withColumn(
        "market", F.when(F.col("n_hours") == 1, F.col("market"))
    )


def _with_coin_baseline(hourly: DataFrame, min_returns: int) -> DataFrame:
    """Add per-coin baseline statistics. Each window partition holds at most one row per calendar hour."""
    coin_window = Window.partitionBy("coin_name")
    is_moving = ~F.coalesce("is_still", F.lit(False))

    def median_abs(value: Column) -> Column:
        return F.median(F.when(is_moving, F.abs(value))).over(coin_window)

    def clip_outliers(value: Column) -> Column:
        paired = F.when(
            is_moving & F.isnotnull("log_return") & F.isnotnull("market"), value
        )
        return F.signum(paired) * F.least(F.abs(paired), _CLIP * median_abs(paired))

    coin_return = F.col("own_clipped")
    market_return = F.col("market_clipped")
    sum_sq = F.sum(market_return**2).over(coin_window)
    # A beta estimated from only a few returns would overfit and mask an anomaly among them.
    has_history = F.count("log_return").over(coin_window) >= min_returns
    beta = F.when(
        has_history,
        F.try_divide(F.sum(coin_return * market_return).over(coin_window), sum_sq),
    ).otherwise(1.0)
    # Residual variance is higher across an outage and for market moves outside the range beta was fitted on.
    residual_scale = F.sqrt(
        F.col("n_hours")
        + F.coalesce(F.try_divide(F.col("market") ** 2, sum_sq), F.lit(0.0))
    )
    noise = F.greatest(
        _MAD_TO_STDDEV * median_abs(F.col("leftover")), F.lit(_MIN_NOISE)
    )
    return (
        hourly.withColumns(
            {
                "own_clipped": clip_outliers(F.col("log_return")),
                "market_clipped": clip_outliers(F.col("market")),
            }
        )
        .withColumns({"expected": beta * F.col("market"), "latitude": residual_scale})
        .withColumn(
            "leftover", F.expr("(log_return - coalesce(expected, 0)) / latitude")
        )
        .withColumn(
            "off_median",
            F.abs(
                F.log(F.col("close_price") / F.median("close_price").over(coin_window))
            ),
        )
        .withColumns(
            {
                "noise": F.when(has_history, noise),
                "is_pegged": has_history
                & (F.median("off_median").over(coin_window) <= _PEGGED_WITHIN),
                "still_share": F.avg(F.col("is_still").cast("int")).over(coin_window),
            }
        )
    )


def _with_pooled_noise(hourly: DataFrame) -> DataFrame:
    hourly = checkpoint_dataframe(hourly)
    [pooled] = (
        hourly.select("coin_name", "noise")
        .distinct()
        .agg(F.percentile_approx("noise", _COLD_START_QUANTILE))
        .first()
    )
    return hourly.withColumn("noise", F.coalesce("noise", F.lit(pooled)))
