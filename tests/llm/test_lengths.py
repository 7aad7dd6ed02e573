import json
import math
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.lengths import (
    histogram_from_lengths,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from quotelake.llm.tokens import token_count, vocabulary_path
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_rows,
)

BYTE_VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)


def brute_force(texts):
    lengths = np.array(
        [
            len(encoding)
            for encoding in Tokenizer.from_file(BYTE_VOCABULARY_PATH).encode_batch(
                [t or "" for t in texts]
            )
        ]
    )
    rows = []
    for length in set(lengths):
        longer = lengths[lengths > length]
        counts = (
            length,
            sum(lengths == length),
            len(longer),
            longer.sum(),
            len(lengths),
            lengths.sum(),
        )
        rows.append(
            (
                *map(int, counts),
                int(lengths.clip(max=length).sum()),
                float(np.mean(lengths <= length)),
            )
        )
    return sort_rows(rows)


def test_query_matches_brute_force(spark, data_root):
    texts = pq.read_table(f"{data_root}/sf0.01/documents.parquet")["text"].to_pylist()
    assert collect_sorted_rows(
        queries.token_lengths(spark, f"{data_root}/sf0.01")
    ) == brute_force(texts)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_histogram_matches_brute_force(spark, rows):
    histogram_df = length_histogram(
        create_documents_df(spark, rows, clashing=True), BYTE_VOCABULARY_PATH
    )
    assert collect_sorted_rows(histogram_df) == brute_force(text for _, text in rows)


def test_truncated_totals_and_quantiles_are_exact(spark):
    lengths = np.sort(np.random.default_rng(0).integers(3, 400, 100))
    histogram_df = histogram_from_lengths(
        spark.createDataFrame(
            [(length,) for length in lengths.tolist()], "n_tokens long"
        )
    )
    totals_by_limit = {
        limit: int(lengths.clip(max=limit).sum()) for limit in range(410)
    }
    assert collect_sorted_rows(
        truncated_totals(histogram_df, totals_by_limit)
    ) == sort_rows(
        (limit, int(sum(lengths > limit)), total, int(lengths.sum()) - total)
        for limit, total in totals_by_limit.items()
    )
    ranks = {
        percent / 100: max(math.ceil(Fraction(percent, 100) * len(lengths)), 1)
        for percent in range(101)
    }
    expected = [(quantile, int(lengths[rank - 1])) for quantile, rank in ranks.items()]
    assert collect_sorted_rows(length_quantiles(histogram_df, ranks)) == sort_rows(
        expected
    )


def test_rejects_tokenizer_that_crosses_word_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(Path(BYTE_VOCABULARY_PATH).read_text("utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="across word borders"):
        token_count("text", str(tmp_path / "prefixed.json"))
