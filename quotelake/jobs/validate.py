"""Validate records against the producer's rules and quarantine those that fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.jobs.counting import Tally
from quotelake.plans.producer import SOURCE
from quotelake.plans.quality import with_rule_violations
from quotelake.sources.results import store_result
from quotelake.sources.stored import StoredTable

VALID, QUARANTINE = "valid", "quarantine"


def validate_records(
    raw_quotes: DataFrame, target: str, source: str = SOURCE
) -> DataFrame:
    """Write each record whole to ``outcome=valid`` or ``outcome=quarantine``; return the quarantine.

    Both are partitions of one write, so every record lands in exactly one of them. They replace those
    of an earlier run, also if one of them is now empty.
    """
    outcome = F.when(F.size("reasons") == 0, VALID).otherwise(QUARANTINE)
    records = with_rule_violations(raw_quotes, source).withColumn("outcome", outcome)
    table = StoredTable(raw_quotes.sparkSession, target, records.schema, ["outcome"])
    outcome_counts = Tally(
        **{name: F.col("outcome") == name for name in (VALID, QUARANTINE)}
    )
    table.overwrite_partitions(outcome_counts.watch(records))
    for name in (VALID, QUARANTINE):
        if not outcome_counts[name]:
            store_result(records.drop("outcome").limit(0), f"{target}/outcome={name}")
    return table.read().filter(F.col("outcome") == QUARANTINE)
