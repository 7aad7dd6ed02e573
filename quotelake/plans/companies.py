"""Company snapshots: classification history and valuation."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_positive
from quotelake.functions.text import normalize_sector, normalize_ticker
from quotelake.operators.ranks import median_of, compute_value_ranks
from quotelake.operators.skew import HotKeys
from quotelake.operators.timeline import Timeline
from quotelake.operators.top import first_per_key
from quotelake.plans.producer import UNKNOWN
from quotelake.workspace import materialize


def standardize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Normalize ticker and sector, and drop snapshots without a ticker."""
    normalized_df = snapshots.withColumns(
        {"ticker": normalize_ticker(), "sector": normalize_sector()}
    )
    return normalized_df.filter(F.col("ticker") != "")


def filter_classified_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that have both a sector and an industry."""
    columns = ["ticker", "fetched_at", "info_id", "sector", "industry"]
    return standardize_snapshots(snapshots).select(*columns).dropna()


def build_classification_history(classified_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's sector and industry.

    Each run of consecutive snapshots with the same classification becomes one validity period.
    """
    hot_keys = HotKeys.find(classified_df, "ticker")
    periods = (
        Timeline.of(
            classified_df, hot_keys, "fetched_at", keep_first_by=[F.desc("info_id")]
        )
        .runs(F.struct("sector", "industry"), start="valid_from")
        .rows()
        .groupBy("ticker", "valid_from", "sector", "industry")
        .agg(F.count("*").alias("snapshots"))
    )
    if hot_keys:
        periods = materialize(periods, "class-periods")

    def add_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead("valid_from").over(window))

    return (
        Timeline.of(periods, hot_keys, "valid_from")
        .rolling(add_valid_to, before=0, after=1)
        .rows()
        .select("ticker", "valid_from", "valid_to", "sector", "industry", "snapshots")
        .withColumn("is_current", F.isnull("valid_to"))
    )


def valuation_screen(snapshots: DataFrame) -> DataFrame:
    """Compare each company's latest P/E ratio and market cap with its sector."""
    latest_snapshots = first_per_key(
        standardize_snapshots(snapshots),
        ["ticker"],
        [F.desc("fetched_at"), F.desc("info_id")],
    )
    companies = materialize(
        latest_snapshots.select(
            "ticker",
            F.coalesce("sector", F.lit(UNKNOWN)).alias("sector"),
            F.when(is_positive("trailing_pe"), F.col("trailing_pe")).alias("pe_ratio"),
            F.when(F.col("market_cap") > 0, F.col("market_cap").cast("double")).alias(
                "cap"
            ),
        ),
        "companies",
    )
    pe_ranks = materialize(
        compute_value_ranks(companies, ["sector"], "pe_ratio"), "pe-ranks"
    )
    sector_medians = pe_ranks.groupBy("sector").agg(
        median_of("pe_ratio").alias("sector_median_pe")
    )
    sector_caps = companies.groupBy("sector").agg(F.sum("cap").alias("sector_cap"))
    # With both sides materialized, Spark broadcasts small inputs and otherwise splits a skewed join.
    sectors = materialize(sector_caps.join(sector_medians, "sector", "left"), "sectors")
    return (
        companies.join(pe_ranks, ["sector", "pe_ratio"], "left")
        .join(sectors, "sector")
        .select(
            "ticker",
            "sector",
            "pe_ratio",
            "sector_median_pe",
            (F.col("below") + 1).cast("int").alias("pe_rank"),
            (F.col("cap") / F.col("sector_cap")).alias("cap_share"),
        )
    )
