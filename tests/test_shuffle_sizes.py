import pytest

from quotelake import session
from quotelake.sources.tables import read_input
from tests.support import make_quote, write_input_parquet

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def fresh(spark, monkeypatch):
    """Return an isolated session with a tiny target partition size to simulate large inputs."""
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 256, raising=False)
    return session.configure(spark.newSession())


def test_shuffle_partitions_scale_with_input_size_unless_overridden(fresh, tmp_path):
    for row_count in (1, 500):
        path = tmp_path / f"{row_count}.parquet"
        write_input_parquet(
            path,
            "raw_quotes",
            [make_quote(record_id) for record_id in range(row_count)],
        )
        read_input(fresh, str(path), "raw_quotes")
        assert session.get_shuffle_partitions(fresh) == -(-path.stat().st_size // 256)
    fresh.conf.set(INITIAL_PARTITION_NUM_KEY, "3")
    read_input(fresh, str(path), "raw_quotes")
    assert session.get_shuffle_partitions(fresh) == 3
