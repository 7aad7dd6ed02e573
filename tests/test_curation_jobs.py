import random
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from quotelake.jobs.class_history import merge_snapshots, read_history
from quotelake.jobs.sketches import store_daily_sketches
from quotelake.jobs.validate import validate_records
from quotelake.plans.cleaning import clean_quotes
from quotelake.plans.indicators import curate
from quotelake.sources import stored
from quotelake.sources.results import store_result
from tests.support import (
    timestamp_at,
    create_input_df,
    make_quote,
    values,
)

MINUTES_PER_DAY = 24 * 60


def make_quote_history():
    """Build six months of quotes, starting in mid-March, for a daily, a weekly and a monthly ticker."""
    rng = random.Random(8)
    poll_interval_days = {"A/B": 1, "0700": 7, "^C=D": 31}
    ticker_days = [
        (ticker, day)
        for ticker, interval in poll_interval_days.items()
        for day in range(0, 180, interval)
    ]
    return [
        make_quote(
            record_id,
            day * MINUTES_PER_DAY,
            ticker=ticker,
            close=rng.randrange(500, 3000) / 100,
        )
        for record_id, (ticker, day) in enumerate(ticker_days)
    ]


LATE_QUOTES = [
    make_quote(
        1000,
        45.5 * MINUTES_PER_DAY,
        ticker="A/B",
        close=99.0,
        arrived_at=timestamp_at(days=200),
    ),
    make_quote(
        1001,
        3 * MINUTES_PER_DAY,
        ticker="0700",
        close=99.0,
        arrived_at=timestamp_at(days=200),
    ),
    make_quote(
        1002,
        179.5 * MINUTES_PER_DAY,
        ticker="A/B",
        close=99.0,
        arrived_at=timestamp_at(days=200),
    ),
    make_quote(
        1003, 10 * MINUTES_PER_DAY, ticker="NEW", arrived_at=timestamp_at(days=200)
    ),
]


def create_raw_quotes_df(spark, rows):
    return create_input_df(spark, "raw_quotes", rows)


def get_partitions(paths):
    return {"/".join(path.parts[-3:-1]) for path in paths}


# Simulates a job that crashes during a partition overwrite and loses its checkpoint directory.
CRASHING_JOB_SCRIPT = """
import pathlib, sys, tempfile
from quotelake.jobs.increments import curate_increment
from quotelake.session import build_session
from quotelake.sources.stored import StoredTable

def die_halfway(table, _rows):
    for path in pathlib.Path(table.path).glob("year=2026/month=4/ticker=0700/part-*"):
        path.write_bytes(b"")
    sys.exit(7)

StoredTable.overwrite_partitions = die_halfway
vanishing = tempfile.TemporaryDirectory()
spark = build_session(master="local[2]", settings={"spark.checkpoint.dir": vanishing.name})
curate_increment(spark, *sys.argv[1:])
"""


def test_store_result_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("Keep me.")
    with pytest.raises(FileExistsError):
        store_result(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_every_record_is_either_valid_or_quarantined(spark, tmp_path):
    rows = [
        make_quote(1),
        make_quote(1),
        make_quote(2, ticker="abc", high=1.0, source=None),
        make_quote(3, open=None),
    ]
    quarantine_df = validate_records(create_raw_quotes_df(spark, rows), str(tmp_path))
    assert values(quarantine_df, "record_id", "reasons") == [
        (2, ["high_below_low", "ticker_case", "wrong_source"]),
        (3, ["missing_field"]),
    ]
    assert values(spark.read.parquet(str(tmp_path / "outcome=valid")), "record_id") == [
        1
    ]

    for corrected_rows in ([make_quote(1), make_quote(2), make_quote(3)], []):
        assert validate_records(
            create_raw_quotes_df(spark, corrected_rows), str(tmp_path)
        ).isEmpty()
        assert spark.read.parquet(str(tmp_path / "outcome=valid")).count() == len(
            corrected_rows
        )


def test_late_snapshot_splits_validity_period_and_reload_is_idempotent(spark, tmp_path):
    def make_snapshot(info_id, day, sector, ticker="ABC"):
        fields = {"ticker": ticker, "sector": sector, "industry": "Chips"}
        return {"info_id": info_id, "fetched_at": timestamp_at(days=day)} | fields

    initial_batch = [
        make_snapshot(1, 0, "tech"),
        make_snapshot(2, 1, "TECH"),
        make_snapshot(3, 3, "Tech"),
    ]
    initial_batch += [make_snapshot(10 + i, 0, "Other", f"T{i}") for i in range(40)]
    late_batch = [
        make_snapshot(4, 2, "Tech"),
        make_snapshot(5, 2, "energy"),
        make_snapshot(6, 4, None),
    ]
    for batch in (initial_batch, late_batch, late_batch):
        merge_snapshots(create_input_df(spark, "company_info", batch), str(tmp_path))
    history_df = read_history(spark, str(tmp_path))
    assert history_df.count() == 43
    assert values(
        history_df.filter("ticker = 'ABC'"),
        "valid_from",
        "valid_to",
        "sector",
        "snapshots",
    ) == [
        (timestamp_at(days=0), timestamp_at(days=2), "Tech", 2),
        (timestamp_at(days=2), timestamp_at(days=3), "Energy", 1),
        (timestamp_at(days=3), None, "Tech", 1),
    ]


def test_storing_daily_sketches_preserves_other_days(spark, tmp_path):
    store_daily_sketches(
        clean_quotes(
            create_raw_quotes_df(spark, [make_quote(1), make_quote(2, MINUTES_PER_DAY)])
        ),
        str(tmp_path),
    )
    second_day_df = clean_quotes(
        create_raw_quotes_df(
            spark, [make_quote(2, MINUTES_PER_DAY), make_quote(3, MINUTES_PER_DAY + 1)]
        )
    )
    assert values(
        store_daily_sketches(second_day_df, str(tmp_path)), "records", order=["date"]
    ) == [1, 2]
