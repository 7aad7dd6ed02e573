"""Company, sector and market-wide queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.class_history import merge_snapshots, read_history
from quotelake.jobs.sketches import store_daily_sketches
from quotelake.plans import companies, market
from quotelake.queries import inputs
from quotelake.queries.inputs import YEAR
from quotelake.sources.tables import load
from quotelake.workspace import new_shared_path

FIRST_LOAD = datetime(2026, 7, 1, tzinfo=UTC)


def company_class_history(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Build the sector and industry history from an initial load at ``first_load`` and an incremental load."""
    snapshots_df = load(spark, data_dir, "company_info")
    target_path = new_shared_path(spark, "class-history")
    is_initial_load = F.col("fetched_at") < first_load
    merge_snapshots(snapshots_df.filter(is_initial_load), target_path)
    merge_snapshots(snapshots_df.filter(~is_initial_load), target_path)
    return read_history(spark, target_path)


def valuation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's valuation and size with its sector peers."""
    return companies.valuation_screen(load(spark, data_dir, "company_info"))


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap-weighted daily returns and an index per sector."""
    return market.sector_daily_returns(inputs.load_daily_closes(spark, data_dir))


def sector_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest daily price moves per sector and day."""
    return market.sector_top_movers(inputs.load_daily_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers and decliners and compute the advance-decline line."""
    return market.market_breadth(inputs.load_daily_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the market."""
    return market.market_beta(inputs.load_daily_returns(spark, data_dir))


def market_factor_loadings(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor."""
    return market.market_factor_loadings(
        inputs.load_daily_returns(spark, data_dir), year
    )


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by weekday and hour."""
    return market.volume_profile(inputs.load_curated_quotes(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct ticker counts per day, month and year."""
    sketches_df = store_daily_sketches(
        inputs.load_clean_quotes(spark, data_dir), new_shared_path(spark, "sketches")
    )
    return market.active_tickers(sketches_df)


def approx_move_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of price moves per sector and month."""
    return market.move_percentiles(inputs.load_curated_quotes(spark, data_dir))


def approx_similar_tickers(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by daily return similarity."""
    return market.similar_tickers(inputs.load_daily_returns(spark, data_dir), year)
