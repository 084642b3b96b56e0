import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import now

from annals.llm import jobs, jobs_sql, suffix_branches, suffix_tree, token_blocks
from annals.llm.arrays import HashIndex, find, mix64, sort_hashes
from annals.llm.exchange import OVERFLOW_MARKER, Uint16Exchange, unpack_payloads
from annals.llm.suffix_branches import Branches
from annals.llm.suffix_tree import (
    INTERPOLATION_WEIGHTS,
    SuffixTreeModel,
    fit_suffix_tree,
)
from tests.llm.corpus import (
    SMALL_BLOCKS_CONF,
    NON_SPACE,
    EDGE_CASE_TEXTS,
    RELAY_CONF,
    run_sql,
    ascii_lower,
    make_df,
    random_words,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)
from tests.support import configured

END = " "


def events(text, depth):
    """Yield (contexts, token) for each token, with its preceding contexts ordered shortest first."""
    tokens = [END, *NON_SPACE.findall(ascii_lower(text)), END]
    for i in range(1, len(tokens)):
        yield [
            tuple(tokens[i - length : i]) for length in range(min(i, depth) + 1)
        ], tokens[i]


class ReferenceTree:
    def __init__(self, texts, max_depth, min_count, min_divergence):
        self.depth = max_depth
        self.after = defaultdict(Counter)
        for text in texts:
            for contexts, token in events(text, max_depth):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.weights = {}
        for context, total in self.totals.items():
            if context and total >= min_count:
                gain, weight = max(
                    (self.gain(context, weight), weight)
                    for weight in INTERPOLATION_WEIGHTS
                )
                if gain >= min_divergence:
                    self.weights[context] = weight

    def gain(self, context, weight):
        def leave_one_out_prob(node, token):
            return (self.after[node][token] - 1) / max(self.totals[node] - 1, 1)

        gain = 0
        for token, count in self.after[context].items():
            ratio = count > 1 and leave_one_out_prob(
                context, token
            ) / leave_one_out_prob(context[1:], token)
            gain += count * math.log(1 - weight + weight * ratio)
        return gain

    def probability(self, contexts, token):
        unigram_counts = self.after[()]
        prob = (unigram_counts[token] + 0.5) / (
            self.totals[()] + 0.5 * (len(unigram_counts) + 1)
        )
        for context in contexts:
            if weight := self.weights.get(context):
                context_prob = self.after[context][token] / self.totals[context]
                prob = weight * context_prob + (1 - weight) * prob
        return prob

    def score(self, text):
        return sum(
            math.log10(self.probability(*event)) for event in events(text, self.depth)
        )


def generate_patterned_text(seed, count):
    """Generate random words mixed with phrases whose last word is predictable only from their first."""
    rng = random.Random(seed)
    phrases = ["Red of a sea", "blue of a sky"]
    return " ".join(
        rng.choice([word, word, *phrases]) for word in random_words(seed, count, 300)
    )


@pytest.mark.parametrize(
    "conf", [SMALL_BLOCKS_CONF, RELAY_CONF], ids=["direct", "relayed"]
)
def test_matches_reference_tree_over_many_blocks(spark, conf):
    training = [
        *EDGE_CASE_TEXTS,
        *(generate_patterned_text(seed, 150) for seed in range(50)),
        generate_patterned_text(99, 5000),
    ]
    options = {"max_depth": 4, "min_count": 2, "min_divergence": 5.0}
    reference = ReferenceTree(training, **options)
    assert ("red", "of", "a") in reference.weights
    assert ("of", "a") not in reference.weights
    num_candidates = sum(
        total >= options["min_count"] for total in reference.totals.values()
    )
    assert len(reference.weights) < num_candidates / 2
    contexts = [(), ("a",), ("of", "a"), ("red", "of", "a")]
    all_tokens = [*reference.after[()], "never seen"]
    assert sum(
        reference.probability(contexts, token) for token in all_tokens
    ) == pytest.approx(1)

    texts = [
        *training,
        generate_patterned_text(100, 300),
        "words that nobody knows",
        "red of a sky",
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (3, texts[-2]), (3, texts[-2])]
    with configured(spark, conf):
        model = fit_suffix_tree(make_df(spark, enumerate(training)), **options)
        scored = model.score(
            add_conflicting_columns(make_df(spark, rows), "score", "shard")
        ).collect()
    assert model.tree.shards > 3
    assert model.retained_contexts() == len(reference.weights)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-9)


@pytest.mark.parametrize(
    "conf", [{}, SMALL_BLOCKS_CONF], ids=["one block", "many blocks"]
)
def test_learns_rare_contexts_by_default(spark, conf):
    training = [random_sentence(seed, 1000, 100) for seed in range(30)] + [
        "ta open sesame"
    ] * 2
    reference = ReferenceTree(training, 5, 1, 5.0)
    assert ("open",) in reference.weights
    assert reference.totals[("open",)] < reference.totals[()] / 10_000
    texts = ["open sesame", "open ta", random_sentence(99, 300, 100), *training]
    with configured(spark, conf):
        model = fit_suffix_tree(make_df(spark, enumerate(training)))
        scored = collect_sorted(
            model.score(make_df(spark, enumerate(texts))).select("doc_id", "score")
        )
    assert [score for _, score in scored] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )
    assert (
        model.retained_contexts() == len(reference.weights) > len(model.tree.contexts)
    )


def test_small_model_scores_larger_corpus(spark):
    training = [generate_patterned_text(1, 500)]
    texts = [generate_patterned_text(seed, 1500) for seed in range(8)]
    model = fit_suffix_tree(make_df(spark, enumerate(training)), 3, 2, 5.0)
    with configured(spark, SMALL_BLOCKS_CONF):
        scored = collect_sorted(
            model.score(make_df(spark, enumerate(texts))).select("doc_id", "score")
        )
    reference = ReferenceTree(training, 3, 2, 5.0)
    assert [score for _, score in scored] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_model_fit_on_empty_input_returns_zero_scores(spark):
    model = fit_suffix_tree(make_df(spark, []))
    assert model.score(make_df(spark, [])).collect() == []
    assert collect_sorted(
        model.score(make_df(spark, [(1, "a b"), (2, None)])).drop("text")
    ) == [
        (1, 3, 0, 0.0, 0.0),
        (2, 1, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "training", [[generate_patterned_text(1, 500)], []], ids=["some text", "no text"]
)
def test_saved_model_scores_identically_and_cannot_be_overwritten(
    spark, tmp_path, training
):
    model = fit_suffix_tree(make_df(spark, enumerate(training)))
    path = str(tmp_path / "model")
    model.save(path)
    docs = make_df(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_patterned_text(2, 300)])
    )
    assert collect_sorted(
        SuffixTreeModel.load(spark, path).score(docs)
    ) == collect_sorted(model.score(docs))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(path)


def test_contexts_improve_scores_on_held_out_documents(spark, sample_dir):
    result = sorted(jobs.suffix_tree_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in result
    )
    training = pa.table({"doc_id": [row.doc_id for row in result if not row.held_out]})
    expected = run_sql(jobs_sql.WORD_COUNT_SCORES, sample_dir, training=training)
    for row, expected_row in zip(result, expected, strict=True):
        assert (row.doc_id, *row[2:6]) == pytest.approx(expected_row, rel=1e-10)
    held_out = [row for row in result if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


def test_texts_are_read_once_to_fit_and_twice_to_score_regardless_of_wave_count(spark):
    texts = [generate_patterned_text(seed, 600) for seed in range(40)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_df(spark, enumerate(texts)).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    with configured(spark, SMALL_BLOCKS_CONF):
        model = fit_suffix_tree(docs)
        assert rows_read.value == len(texts)
        assert len(model.score(docs).collect()) == len(texts)
    assert rows_read.value == 3 * len(texts)


def test_raises_if_texts_change_after_scoring(spark):
    docs = make_df(spark, [(1, "a b")])
    scored = fit_suffix_tree(docs).score(docs.withColumn("text", now().cast("string")))
    with pytest.raises(SparkRuntimeException, match="have changed"):
        scored.collect()


def test_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([2**63 + 1, 3, 2**64 - 1, 2**63, 3, 0, 2**63 + 1], np.uint64)
    sorted_hashes, indices = sort_hashes(hashes)
    assert (sorted_hashes.tolist(), indices.tolist()) == (
        sorted(hashes.tolist()),
        [5, 1, 4, 3, 0, 6, 2],
    )
    assert HashIndex(hashes[:4]).find(hashes).tolist() == [0, 1, 2, 3, 1, -1, 0]
    assert HashIndex(hashes[:0]).find(hashes).tolist() == [-1] * 7


def test_exchange_round_trips_small_and_overflow_values():
    words = np.array(
        [0, OVERFLOW_MARKER - 1, OVERFLOW_MARKER, OVERFLOW_MARKER + 1, 2**64 - 1],
        np.uint64,
    )
    counts = np.array([OVERFLOW_MARKER, 1, 2**32 - 1, 0, 7], np.uint32)
    exchange = Uint16Exchange(2, 1, (np.uint64, np.uint32))
    slices = exchange.sliced(0, np.array([0, 0, 1, 1, 1]), words, counts)
    received = exchange.entries(pa.table(slices, ["block", "shard", "payload"]))
    assert [field.tolist() for field in received] == [
        words.tolist(),
        counts.tolist(),
        [0, 2, 5],
    ]


@pytest.fixture
def sorted_sizes(monkeypatch):
    """Record the length of each array sorted while building branches or an index."""
    sizes = []

    def spy_sort_hashes(hashes):
        sizes.append(len(hashes))
        return sort_hashes(hashes)

    monkeypatch.setattr("annals.llm.suffix_branches.sort_hashes", spy_sort_hashes)
    monkeypatch.setattr("annals.llm.arrays.sort_hashes", spy_sort_hashes)
    return sizes


def test_context_with_single_successor_is_not_extended(sorted_sizes):
    words = np.tile(np.arange(2, 102, dtype=np.uint64), 50)
    paths = [mix64(np.roll(words, 1)), *(np.roll(words, lag) for lag in range(2, 6))]
    branches = Branches.grown(
        words, np.zeros_like(words), paths, np.array([len(words)]), 2, 5.0
    )
    assert sorted(branches.keys) == sorted(set(paths[0]))
    assert sum(sorted_sizes) == 2 * len(words)


def test_shard_serves_queries_without_sorting_successors_again(spark, sorted_sizes):
    model = fit_suffix_tree(
        make_df(spark, enumerate([random_sentence(1, 3000, 100)] * 4)), max_depth=1
    )
    exchange = Uint16Exchange(1, 1, (np.uint64, np.uint32, np.uint64))
    query = exchange.sliced(0, *np.array([[0], [2], [0], [3]]))
    tables = model.counts.drop("shard").toArrow(), pa.table(
        query, ["block", "shard", "payload"]
    )
    shard_input = pa.concat_tables(tables, promote_options="default").append_column(
        "copy", [[0, 0]]
    )
    assert (
        len(
            list(
                suffix_tree._serve_queries(
                    model.tree, exchange, shard_input.to_batches()
                )
            )
        )
        == 1
    )
    assert model.retained_contexts() >= 100
    assert sum(sorted_sizes) < 500


def test_block_does_not_materialize_all_token_paths(monkeypatch):
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 0))
    monkeypatch.setattr("gc.freeze", Mock())
    num_tokens = 500_000
    texts = pa.record_batch({"text": [random_sentence(1, 999, 100)] * 500})
    [row] = token_blocks._tokenize(texts.nbytes * 2, [texts])
    block = pa.record_batch(row, ["part", "place", "size", "words", "codes", "lengths"])
    root = suffix_tree.Contexts(*np.zeros((2, 1), np.uint64), np.array([num_tokens]))
    exchange = Uint16Exchange(100, 1, (np.uint64,) * 8)
    common_words = np.empty(0, np.uint64)
    tracemalloc.start()
    try:
        slices = suffix_tree._count_successors(
            root, 5, exchange, range(100), common_words, [block]
        )
        sent_bytes = sum(
            len(payload) for *_, payloads in slices for payload in payloads
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sent_bytes > 60 * num_tokens
    assert peak_bytes < 80 * num_tokens


class TieBreakingTree(ReferenceTree):
    """Reference tree that breaks gain ties by choosing the smallest weight, as the model does."""

    def gain(self, context, weight):
        return super().gain(context, weight) - 1e-12 * weight


@pytest.mark.parametrize(
    "options", [(0, 2, 5), (1, 3, 2.5), (6, 2, 0.77), (3, 1, -0.5)], ids=str
)
def test_pruning_retains_all_qualifying_contexts(spark, options):
    training = [
        *EDGE_CASE_TEXTS,
        *(random_sentence(seed, seed % 40, 7) for seed in range(150)),
    ]
    training += [
        f"a a a a a a a open {word}" for word in ["sesame"] * 9 + random_words(1, 5)
    ]
    reference = TieBreakingTree(training, *options)
    texts = [*training, "open ta", random_sentence(9, 300, 9)]
    with configured(spark, {"spark.annals.llm.blockBytes": "6000"}):
        model = fit_suffix_tree(make_df(spark, enumerate(training)), *options)
        scored = collect_sorted(
            model.score(make_df(spark, enumerate(texts))).select("doc_id", "score")
        )
    assert model.retained_contexts() == len(reference.weights)
    assert [score for _, score in scored] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_model_saved_without_index_scores_identically(spark, tmp_path):
    docs = make_df(spark, [(1, " ".join([generate_patterned_text(1, 500)] * 2))])
    model = fit_suffix_tree(docs)
    path = str(tmp_path / "model")
    indexed_table = model.counts.toArrow()
    keys, weights, _, sizes, _ = unpack_payloads(
        indexed_table["contexts"], np.uint64, float, np.int64, np.int64
    )
    counts, words, _ = unpack_payloads(indexed_table["common"], np.uint32, np.uint16)
    successors = words.astype(np.uint64), counts.astype(np.int64)
    packed = Branches(
        keys, np.full(len(keys), -1), weights, sizes, *successors
    ).packed()
    column_names = ["shard", "trunk", "retained", "branches", "successors"]
    unindexed_table = pa.table(
        [*indexed_table.select(column_names[:3]).columns, *packed], column_names
    )
    replace(model, counts=spark.createDataFrame(unindexed_table)).save(path)
    assert len(keys) > 0
    assert collect_sorted(
        SuffixTreeModel.load(spark, path).score(docs)
    ) == collect_sorted(model.score(docs))


def test_hash_index_matches_unindexed_search():
    hashes = np.append(
        mix64(np.arange(50_000, dtype=np.uint64)), np.arange(1, 99, dtype=np.uint64)
    )
    for subset in hashes[::2], hashes[1::2]:
        assert HashIndex(subset).find(hashes).tolist() == find(hashes, subset).tolist()


@pytest.mark.parametrize("shards, span", [(3, 1), (256, 1), (70_000, 264)])
def test_batched_slicing_matches_unbatched_slicing(shards, span):
    words = mix64(np.arange(100_000, dtype=np.uint64)) >> 47
    shard_ids = (words % shards).astype(np.min_scalar_type(shards))
    exchange = Uint16Exchange(shards, span, (np.uint64,))
    in_range = shard_ids >= 1
    batches = exchange.gathered(
        7, shard_ids, lambda indices: [words[indices]], range(1, shards)
    )
    unbatched = exchange.sliced(7, shard_ids[in_range], words[in_range])
    assert [row for batch in batches for row in zip(*batch)] == list(zip(*unbatched))
