import re
from pathlib import Path

import pytest

from quotelake.cli import main
from quotelake.queries.index import QUERIES
from tests.support import assert_same_rows, run_reference_query, values


def run(command, *args, **options):
    main([command, *args, *[f"--{name}={value}" for name, value in options.items()]])


def test_runs_query_by_name(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    run("query", "daily_bars", data=data_dir, output=tmp_path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "daily_bars")),
        run_reference_query(data_dir, "daily_bars"),
    )


def test_missing_target_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("curate", source="somewhere")
    assert "--target" in capsys.readouterr().err


def test_documented_queries_match_registered_queries():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )
