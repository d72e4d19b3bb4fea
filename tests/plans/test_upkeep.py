"""Table maintenance operations are idempotent."""

from quotewell.plans import upkeep
from quotewell.sources.tables import read_prices, read_table
from tests.compare import assert_same_rows


def test_downsampling_is_idempotent(spark, odd_dir):
    prices_df = read_prices(spark, odd_dir)
    downsampled_df = upkeep.downsample_old_prices(prices_df)
    assert downsampled_df.count() < prices_df.count()
    assert_same_rows(upkeep.downsample_old_prices(downsampled_df), downsampled_df)
