import itertools
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import chaining, passages, queries
from quotelake.llm.chaining import (
    GAP_COST,
    Match,
    align,
    build_chains,
    find_maximal_matches,
    find_similar_spans,
)
from quotelake.llm.passages import PassageRules, remove_repeated_passages
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    generate_words,
    make_edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    split_into_words,
)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_exact_repeats(texts):
    """For each text, yield the word positions covered by a 50-gram that occurs in an earlier text."""
    seen = set()
    for words in (split_into_words(text, lower=True) for text in texts):
        ngram_hashes = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        yield {
            pos
            for i, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for pos in range(i, i + 50)
        }
        seen.update(ngram_hashes)


def get_covered_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def run_passage_deduplication(spark, *word_lists):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]
    return sorted(remove_repeated_passages(create_documents_df(spark, rows)).collect())


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@settings(deadline=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 200), st.integers(1, 20), st.integers(0, 200)),
        min_size=1,
    )
)
def test_first_chain_matches_best_score_from_quadratic_search(match_specs):
    matches = sorted(
        Match(start, start + size, source_start - start)
        for start, size, source_start in match_specs
    )

    def score_gap(left, right):
        gaps = right.start - left.end, right.start + right.shift - left.end - left.shift
        return -GAP_COST * sum(gaps) if min(gaps) >= 0 else -1e9

    scores = []
    for match in matches:
        best = max(
            [
                0,
                *(
                    score + score_gap(prev, match)
                    for prev, score in zip(matches, scores)
                ),
            ]
        )
        scores.append(best + match.end - match.start)
    chains = list(build_chains(matches))
    chain_score = sum(match.end - match.start for match in chains[0]) + sum(
        map(score_gap, chains[0], chains[0][1:])
    )
    assert chain_score == max(scores)
    assert sorted(match for chain in chains for match in chain) == matches


@settings(deadline=None)
@given(st.randoms(), st.integers(2, 200))
def test_span_edit_distance_does_not_exceed_reported_edits(rng, vocab_size):
    source = [rng.randrange(vocab_size) for _ in range(90)]
    words = [
        new
        for old in source
        for new in rng.choices([[old], [], [-1], [old, -1]], [24, 1, 1, 1])[0]
    ]
    position_pairs = itertools.product(range(len(words) - 4), range(len(source) - 4))
    seeds = [(a, b) for a, b in position_pairs if words[a : a + 5] == source[b : b + 5]]
    for chain in list(build_chains(find_maximal_matches(words, source, seeds)))[:5]:
        for alignment in align(words, source, chain):
            for start, end, source_start, source_end, edits in find_similar_spans(
                alignment, 30, 0.8
            ):
                distance = edit_distance(
                    words[start:end], source[source_start:source_end]
                )
                assert end - start >= 30 and distance <= edits <= (end - start) / 5


def test_pruning_does_not_change_alignments(monkeypatch):
    rng, cases = random.Random(8), []
    for vocab_size in [3, 30, 100, 1000] * 250:
        head, middle, source_middle, tail = (
            rng.choices(range(vocab_size), k=rng.randrange(n)) for n in (3, 22, 22, 50)
        )
        cases.append(
            (
                head + middle + tail,
                head + source_middle + tail * rng.randrange(2),
                rng.random() < 0.5,
            )
        )
    for gap, bridge in itertools.product(range(9, 19), (False, True)):
        tail = list(range(60))
        variants = tail, [-1] * gap + tail, [-2] * gap + tail
        cases += [(*pair, bridge) for pair in itertools.permutations(variants, 2)]
    pruned_results = [chaining._extend_alignment(*case) for case in cases]
    assert not chaining._may_pay(range(50), range(50, 100), 0, bridge=True)
    monkeypatch.setattr(chaining, "_may_pay", lambda *_: True)
    assert pruned_results == [chaining._extend_alignment(*case) for case in cases]


def test_query_removes_all_exact_repeats_and_only_verifiable_matches(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet").sort_by("doc_id")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    rows = sorted(queries.repeated_passages(spark, f"{data_root}/sf0.01").collect())
    assert 0.05 < sum(row.removed_words > 0 for row in rows) / len(texts) < 0.25
    for row, repeated_positions in zip(
        rows, find_exact_repeats(texts.values()), strict=True
    ):
        removed_positions, text = get_covered_positions(row), texts[row.doc_id]
        assert (
            repeated_positions <= removed_positions
            and len(removed_positions) == row.removed_words
        )
        assert split_into_words(row.text) == [
            word
            for pos, word in enumerate(split_into_words(text))
            if pos not in removed_positions
        ]
        assert removed_positions or row.text == text
        for passage in row.passages:
            words = split_into_words(text, lower=True)[passage.start : passage.end]
            source_words = split_into_words(texts[passage.source_id], lower=True)[
                passage.source_start : passage.source_end
            ]
            assert passage.source_id < row.doc_id and len(words) >= max(
                50, 5 * passage.edits
            )
            assert (
                words == source_words
                or len(words) > 300
                or edit_distance(words, source_words) <= passage.edits
            )


def test_removes_edited_passage_and_keeps_passage_below_min_length(spark):
    passage = generate_words(120, 1)
    unique_words = generate_words(60, 2)
    edited = [
        *passage[:20],
        "changed",
        *passage[21:50],
        *passage[53:90],
        "two",
        "MORE",
        *passage[90:],
    ]
    first, second, third = run_passage_deduplication(
        spark, passage, unique_words[:30] + edited + unique_words[30:], passage[:49]
    )
    assert (first.removed_words, third.removed_words) == (0, 0)
    assert second.text == " ".join(unique_words) and second.n_chars == len(second.text)
    assert [tuple(span) for span in second.passages] == [(30, 149, 0, 0, 120, 6)]


def test_high_recall_for_short_passages_with_ten_percent_edits(spark):
    rng, texts = random.Random(6), []
    for seed in range(200):
        passage = generate_words(70, seed)
        edited = [[word] for word in passage]
        for pos in rng.sample(range(70), 7):
            edited[pos] = rng.choice([[], ["new"], [passage[pos], "new"]])
        texts += [passage, list(itertools.chain(*edited))]
    rows = run_passage_deduplication(spark, *texts)
    assert not any(row.removed_words for row in rows[::2])
    assert sum(row.removed_words >= 50 for row in rows[1::2]) >= 194


def test_keeps_unique_text_between_shared_passages(spark):
    shared_words = generate_words(600, 1)
    unique_words = generate_words(30, 2)
    _, second = run_passage_deduplication(
        spark, shared_words, [*shared_words[:300], *unique_words, *shared_words[330:]]
    )
    assert second.text == " ".join(unique_words)


def test_removes_passage_spanning_long_runs_of_edits(spark):
    # The passages and their edits are synthetic.
    new_words = [f"own{i}" for i in range(16)]
    sources = [
        generate_words(size, seed)
        for seed, size in enumerate([90, 245, 101, 106, 90, 60])
    ]
    insert_src, interleave_src, delete_src, replace_src, overlap_src, short_src = (
        sources
    )
    copies = [
        insert_src[:45] + new_words[:11] + insert_src[45:],
        [
            word
            for pos in range(0, 245, 49)
            for word in interleave_src[pos : pos + 49] + new_words[:11]
        ][:-11],
        delete_src[:45] + delete_src[56:],
        replace_src[:45] + new_words + replace_src[61:],
        overlap_src[:46] + new_words[:13] + overlap_src[45:],
        short_src[:30] + new_words + short_src[30:],
    ]
    rows = run_passage_deduplication(spark, *sources, *copies)[len(sources) :]
    assert [[tuple(span) for span in row.passages] for row in rows] == [
        [(0, 101, 0, 0, 90, 11)],
        [(0, 289, 1, 0, 245, 44)],
        [(0, 90, 2, 0, 101, 11)],
        [(0, 106, 3, 0, 106, 16)],
        [(0, 104, 4, 0, 90, 14)],
        [],
    ]
    assert [row.text for row in rows] == [""] * 5 + [" ".join(copies[-1])]


def test_keeps_long_insertion_and_removes_short_trailing_match(spark):
    shared_words = generate_words(330, 1)
    unique_words = generate_words(60, 2)
    _, second = run_passage_deduplication(
        spark, shared_words, [*shared_words[:300], *unique_words, *shared_words[300:]]
    )
    assert second.text == " ".join(unique_words) and second.removed_words == 330


def test_detects_repeat_despite_intervening_short_quotations(spark):
    passage = generate_words(50, 1)
    quotations = [
        passage[pos : pos + 30] + generate_words(40, 10 + pos)
        for pos in range(0, 21, 5)
    ]
    rows = run_passage_deduplication(
        spark,
        *quotations[:2],
        passage,
        *quotations[2:],
        passage[:28],
        generate_words(9, 2) + passage,
    )
    assert [row.removed_words for row in rows] == [0] * 7 + [50]


@pytest.mark.parametrize("lot_size", [8192, 3])
def test_detects_edited_repeat_despite_short_quotations_around_source(
    spark, tiny_batches, monkeypatch, lot_size
):
    monkeypatch.setattr("quotelake.llm.passages._LOT_SIZE", lot_size, raising=False)
    # The passage and its edits are synthetic.
    passage = generate_words(80, 1)
    edited = [*passage[:40], "changed", *passage[41:]]
    quotations = [
        passage[pos : pos + 30] + generate_words(40, 10 + pos)
        for pos in range(0, 51, 5)
    ]
    rows = run_passage_deduplication(
        spark, *quotations, passage, *(words[:45] for words in quotations), edited
    )
    assert [tuple(span) for span in rows[-1].passages] == [
        (0, 80, len(quotations), 0, 80, 1)
    ]
    assert not any(row.removed_words for row in rows[:-1])


def test_deduplicates_many_independently_edited_copies(spark):
    # The passage and its edits are synthetic.
    rng = random.Random(7)
    passage = generate_words(100, 1)
    copies = []
    for copy_idx in range(300):
        intact_start = rng.randrange(80)
        edit_positions = rng.sample(
            [
                pos
                for pos in range(5, 95)
                if not intact_start <= pos < intact_start + 20
            ],
            16,
        )
        copies.append(
            [
                f"new{copy_idx}x{pos}" if pos in edit_positions else word
                for pos, word in enumerate(passage)
            ]
        )
    original, *rows = run_passage_deduplication(spark, passage, *copies)
    assert original.removed_words == 0
    assert sum(row.removed_words >= 85 for row in rows) == 300


def test_keeps_shared_passage_only_in_first_document(spark, tiny_batches):
    rng = random.Random(3)
    passage = generate_words(55, 1)
    prefixes = [
        [f"w{doc_id}x{pos}" for pos in range(rng.randrange(40))]
        for doc_id in range(150)
    ]
    rows = run_passage_deduplication(
        spark, *(prefix + passage * 2 for prefix in prefixes)
    )
    assert [row.removed_words for row in rows] == [0] + [110] * 149


def test_seeds_are_computed_once_for_most_documents(spark, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    original_seeds = passages._seeds

    def seeds_spy(batches, rules):
        for batch in batches:
            rows_processed.add(len(batch))
            yield from original_seeds([batch], rules)

    monkeypatch.setattr(passages, "_seeds", seeds_spy)
    run_passage_deduplication(spark, *(generate_words(60, seed) for seed in range(300)))
    assert 300 <= rows_processed.value < 330


def test_skewed_seed_matches_nearest_predecessor_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(passages, "_SAMPLED_SHARE", 1.0)
    rules = PassageRules()
    docs_df = create_documents_df(
        spark, [(doc_id, generate_prose(55, 1)) for doc_id in range(400)] * 2
    )
    keyed_df = docs_df.selectExpr(
        "doc_id AS rank", "0L AS version", "struct(text) AS row"
    )
    partition_bounds = passages._compute_partition_bounds(
        keyed_df.select("rank", "version", "row.text"), rules
    )
    assert len(partition_bounds) > len({seed for seed, *_ in partition_bounds})
    matches_df = passages._resolve_seed_matches(
        passages._build_seed_pairs(keyed_df, rules)
    )
    assert set(collect_sorted_rows(matches_df, "here.rank", "there.rank")) == {
        (rank, rank - 1) for rank in range(1, 400)
    }


def test_removes_all_exact_repeats_in_periodic_text(spark):
    rng = random.Random(4)
    texts = [
        [
            word
            for _ in range(4)
            for word in generate_words(rng.choice([1, 2, 7]), 0) * rng.randint(5, 90)
        ]
        for _ in range(40)
    ]
    for row, repeated_positions in zip(
        run_passage_deduplication(spark, *texts),
        find_exact_repeats(map(" ".join, texts)),
        strict=True,
    ):
        assert repeated_positions <= get_covered_positions(row)


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (20, "again " * 300),
        (21, "Kept\n" + generate_prose(80, 11).upper() + " too"),
        (22, generate_prose(80, 10)),
    ]
    extra_rows += [(23, generate_prose(80, 13)), (24, generate_prose(200_000, 7))]
    input_df = create_documents_df(
        spark, make_edge_case_documents() + extra_rows, clashing=True
    )
    result_df = remove_repeated_passages(input_df)
    expected = [
        (None, "") if row == (None, generate_prose(80, 10)) else row
        for row in make_edge_case_documents()
    ]
    expected += [(20, ""), (21, "Kept\ntoo"), extra_rows[2], (23, ""), (24, "")]
    assert result_df.columns == [*input_df.columns, "removed_words", "passages"]
    assert collect_sorted_rows(result_df, "doc_id", "text", "rank") == sort_rows(
        (*row, "own") for row in expected
    )


def test_handles_empty_input(spark):
    assert run_passage_deduplication(spark) == []


def test_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError):
        PassageRules(min_words=10)
