"""Display text and JSON documents served to clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.functions.text import (
    format_timestamp,
    format_fixed_point,
    money,
    signed_percent,
    tone,
    upper_case,
)
from quotewell.plans.analysis import HORIZONS, Horizons, get_change_column_names

# Timestamp formats for chart axes and tooltips.
CLOCK_PATTERN = "HH:mm"
DATE_TIME_PATTERN = "dd.MM.yyyy HH:mm:ss"


def unpivot_changes(report: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Unpivot the change columns of an analysis into `horizon` and `change_pct` rows."""
    change_cols = get_change_column_names(horizons)
    id_cols = [name for name in report.columns if name not in change_cols]
    value_cols = [
        F.col(name).alias(label) for name, label in zip(change_cols, horizons)
    ]
    return report.unpivot(id_cols, value_cols, "horizon", "change_pct")


def build_cards(report: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Build one price change card per coin and horizon, including the coin's header line."""
    price_text = F.coalesce(
        F.concat(F.lit("$"), money(F.col("current_price"))), F.lit("N/A")
    )
    with_header = report.withColumn(
        "header", F.concat(upper_case(F.col("coin_name")), F.lit(": "), price_text)
    )
    change = F.col("change_pct")
    return unpivot_changes(with_header, horizons).select(
        "coin_name",
        "horizon",
        "header",
        signed_percent(change).alias("change_text"),
        tone(change).alias("tone"),
    )


def format_point_labels(series: DataFrame) -> DataFrame:
    """Format the axis and tooltip labels of each chart point, with times in UTC."""
    return series.select(
        "coin_name",
        "ts",
        format_timestamp("ts", CLOCK_PATTERN).alias("clock_label"),
        format_timestamp("ts", DATE_TIME_PATTERN).alias("time_label"),
        format_fixed_point(F.col("price_usd"), 2).alias("axis_text"),
        format_fixed_point(F.col("price_usd"), 4).alias("tooltip_text"),
    )


def to_json_documents(report: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Serialize each coin's analysis to a single-line `json_text`, with missing values as explicit nulls."""
    payload = F.struct("coin_name", "current_price", *get_change_column_names(horizons))
    return report.select(
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("json_text")
    )


def parse_json_documents(
    documents: DataFrame, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Parse each `json_text` and return it with its top-level key count and parsed values."""
    numeric_cols = ["current_price", *get_change_column_names(horizons)]
    schema = ", ".join(
        ["coin_name string", *(f"{name} double" for name in numeric_cols)]
    )
    return documents.withColumn(
        "parsed", F.from_json("json_text", schema, {"mode": "FAILFAST"})
    ).select(
        "parsed.coin_name",
        "json_text",
        F.size(F.json_object_keys("json_text")).alias("n_members"),
        *(f"parsed.{name}" for name in numeric_cols),
    )
