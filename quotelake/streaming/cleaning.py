"""Parse, validate and deduplicate the stream of JSON messages.

Each batch is compared with the existing rows in its date partitions. This needs no watermark, so records
may arrive in any order, and replaying a batch is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.top import first_per_key
from quotelake.plans.cleaning import (
    QUOTE_KEY,
    deduplicate_quotes,
    is_valid,
    standardize,
)
from quotelake.schemas import (
    DATE,
    DOUBLE,
    LONG,
    QUOTE_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
)
from quotelake.sources.messages import parse_fields
from quotelake.sources.stored import StoredTable
from quotelake.streaming.feed import Feed
from quotelake.streaming.running import Until, run
from quotelake.streaming.settling import is_late
from quotelake.workspace import materialize, scratch

_ARRIVAL_SCHEMA = struct(arrived_at=TIMESTAMP, sequence_number=LONG)
_KEY_SCHEMA = struct(ticker=STRING, timestamp=TIMESTAMP)
_VALUE_SCHEMA = struct(
    **{
        field.name: field.dataType
        for field in QUOTE_SCHEMA
        if field.name not in QUOTE_KEY
    }
)
_CLEAN_SCHEMA = struct(_KEY_SCHEMA, _VALUE_SCHEMA, _ARRIVAL_SCHEMA, date=DATE)
_SCREENED_SCHEMA = struct(
    _ARRIVAL_SCHEMA,
    _KEY_SCHEMA,
    close=DOUBLE,
    reason=STRING,
    data=STRING,
    outcome=STRING,
    arrival_date=DATE,
)


def clean_messages(feed: Feed, target: str, until: Until) -> DataFrame:
    """Write accepted quotes to ``clean`` and return the ``status`` of every record processed so far.

    Malformed, invalid and late records go to ``screened/outcome=quarantine`` with their rejection reason
    and raw payload; the rest are logged in ``screened/outcome=passed``. Among those, the earliest arrival
    of each quote is accepted regardless of processing order, and the others are marked as duplicates.
    """
    run(
        {
            "cleaning": feed.read().writeStream.foreachBatch(
                partial(_clean_batch, target=target)
            )
        },
        target,
        until,
    )
    screened_df, clean_df = (
        table.read() for table in _get_output_tables(feed.spark, target)
    )
    accepted_df = clean_df.select("sequence_number", F.lit("accepted").alias("verdict"))
    status = F.coalesce("reason", "verdict", F.lit("duplicate"))
    return screened_df.join(accepted_df, "sequence_number", "left").select(
        "sequence_number", status.alias("status"), *QUOTE_KEY, "close"
    )


def _clean_batch(records: DataFrame, _batch_id: int, target: str) -> None:
    screened_table, clean_table = _get_output_tables(records.sparkSession, target)
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(~is_valid(), "invalid")
        .when(is_late(), "late")
    )
    deduplicated_df = first_per_key(records, ["sequence_number"], ["arrived_at"])
    quotes_df = standardize(parse_fields(deduplicated_df, "data"))
    validated_df = quotes_df.withColumns({"reason": reason, "is_valid": is_valid()})
    is_rejected = F.isnotnull("reason")
    annotated_df = validated_df.withColumns(
        {
            **{
                name: F.when(F.col("is_valid"), F.col(name))
                for name in (*QUOTE_KEY, "close")
            },
            "data": F.when(is_rejected, F.col("data")),
            "outcome": F.when(is_rejected, "quarantine").otherwise("passed"),
            "arrival_date": F.to_date("arrived_at"),
            "date": F.to_date("timestamp"),
        }
    )
    with scratch(records.sparkSession):
        parsed_df = materialize(annotated_df, "parsed")
        passed_df = parsed_df.filter(~is_rejected).select(*_CLEAN_SCHEMA.names)
        clean_table.recover()
        existing_df = clean_table.read_partitions_of(passed_df).join(
            passed_df, list(QUOTE_KEY), "left_semi"
        )
        clean_table.merge(
            deduplicate_quotes(
                passed_df.unionByName(existing_df), _ARRIVAL_SCHEMA.names
            ),
            QUOTE_KEY,
        )
        screened_table.append_missing(parsed_df, ["sequence_number"])


def _get_output_tables(
    spark: SparkSession, target: str
) -> tuple[StoredTable, StoredTable]:
    return (
        StoredTable(
            spark, f"{target}/screened", _SCREENED_SCHEMA, ["outcome", "arrival_date"]
        ),
        StoredTable(spark, f"{target}/clean", _CLEAN_SCHEMA, ["date"], order=QUOTE_KEY),
    )
