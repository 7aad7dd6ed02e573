"""Explicit schemas for the input tables and the curated table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_SCHEMA = struct(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)

QUOTE_SCHEMA = struct(
    struct(ticker=STRING, timestamp=STRING),
    BAR_SCHEMA,
    market_cap=LONG,
    pe_ratio=DOUBLE,
    sector=STRING,
    industry=STRING,
    fifty_two_week_high=DOUBLE,
    fifty_two_week_low=DOUBLE,
    moving_avg_50=DOUBLE,
    moving_avg_200=DOUBLE,
    source=STRING,
    pipeline_version=STRING,
)

PRODUCED_QUOTE_SCHEMA = struct(
    QUOTE_SCHEMA, above_50ma=BOOLEAN, position_in_52w_range=DOUBLE
)

RAW_QUOTES_SCHEMA = struct(struct(record_id=LONG, arrived_at=TIMESTAMP), QUOTE_SCHEMA)

STREAM_RECORDS_SCHEMA = struct(
    sequence_number=LONG,
    shard_id=STRING,
    partition_key=STRING,
    arrived_at=TIMESTAMP,
    data=STRING,
)

RAW_FILES_SCHEMA = struct(file_path=STRING, delivered_at=TIMESTAMP, body=STRING)

MINUTE_BARS_SCHEMA = struct(
    struct(bar_id=LONG, ticker=STRING, bar_time=TIMESTAMP), BAR_SCHEMA
)

COMPANY_INFO_SCHEMA = struct(
    info_id=LONG,
    ticker=STRING,
    fetched_at=TIMESTAMP,
    market_cap=LONG,
    trailing_pe=DOUBLE,
    sector=STRING,
    industry=STRING,
    fifty_two_week_high=DOUBLE,
    fifty_two_week_low=DOUBLE,
    fifty_day_average=DOUBLE,
    two_hundred_day_average=DOUBLE,
)

WATCHLISTS_SCHEMA = struct(watchlist_id=LONG, ticker=STRING)

POLLS_SCHEMA = struct(
    poll_id=LONG, watchlist_id=LONG, ticker=STRING, polled_at=TIMESTAMP
)

SEND_CALLS_SCHEMA = struct(
    call_id=LONG,
    watchlist_id=LONG,
    called_at=TIMESTAMP,
    call_type=STRING,
    partition_keys=ArrayType(STRING),
    response=struct(
        failed_record_count=INT,
        records=ArrayType(struct(shard_id=STRING, error_code=STRING)),
    ),
    error_message=STRING,
)

METRIC_POINTS_SCHEMA = struct(
    resource_name=STRING,
    metric_name=STRING,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    amount=DOUBLE,
)

INPUT_SCHEMAS = {
    "raw_quotes": RAW_QUOTES_SCHEMA,
    "stream_records": STREAM_RECORDS_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "minute_bars": MINUTE_BARS_SCHEMA,
    "company_info": COMPANY_INFO_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "polls": POLLS_SCHEMA,
    "send_calls": SEND_CALLS_SCHEMA,
    "metric_points": METRIC_POINTS_SCHEMA,
}

CURATED_SCHEMA = struct(
    struct(
        ticker=STRING,
        timestamp=TIMESTAMP,
        date=DATE,
        year=INT,
        month=INT,
        week_of_year=INT,
        day_of_week=INT,
        hour=INT,
    ),
    BAR_SCHEMA,
    price_change=DOUBLE,
    price_change_pct=DOUBLE,
    intraday_range=DOUBLE,
    intraday_range_pct=DOUBLE,
    ma_7=DOUBLE,
    ma_14=DOUBLE,
    ma_30=DOUBLE,
    vol_ma_7=DOUBLE,
    volatility_7d=DOUBLE,
    above_ma_7=INT,
    above_ma_30=INT,
    volume_spike=INT,
    value_at_risk_1d=DOUBLE,
    risk_tier=STRING,
    market_cap=LONG,
    pe_ratio=DOUBLE,
    sector=STRING,
    industry=STRING,
    fifty_two_week_high=DOUBLE,
    fifty_two_week_low=DOUBLE,
    source=STRING,
    pipeline_version=STRING,
)
