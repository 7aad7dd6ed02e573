"""Store daily sketches so that longer periods can be queried without scanning quotes."""

from pyspark.sql import DataFrame

from quotelake.plans.market import daily_ticker_sketches
from quotelake.sources.stored import StoredTable
from quotelake.workspace import materialize, scratch


def store_daily_sketches(quotes: DataFrame, target: str) -> DataFrame:
    """Upsert sketches for the dates in ``quotes`` and return the full table. Other dates are unchanged."""
    with scratch(quotes.sparkSession):
        new_sketches = materialize(daily_ticker_sketches(quotes), "daily-sketches")
        table = StoredTable(
            quotes.sparkSession, target, new_sketches.schema, ["year", "month"]
        )
        table.upsert(new_sketches, ["date"])
    return table.read()
