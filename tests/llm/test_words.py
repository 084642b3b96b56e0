import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm import words as letters
from annals.llm.exchange import (
    Exchange,
    pack_responses,
    unpack_responses,
    unpack_payloads,
)
from annals.llm.tasks import rebatch_by_size
from annals.llm.words import Words
from tests.llm.corpus import ALPHANUMERIC, NON_SPACE, ascii_lower, table

TEXTS = st.lists(st.text("aB \t\n\x00é\u00a0.1", max_size=40), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    for char_class, pattern in (letters.NON_SPACE, NON_SPACE), (
        letters.ALPHANUMERIC,
        ALPHANUMERIC,
    ):
        words = Words(batch, char_class, lower=True)
        expected = [pattern.findall(ascii_lower(text)) for text in texts]
        assert words.counts.tolist() == list(map(len, expected))
        assert words.strings(np.arange(len(words))).to_pylist() == sum(expected, [])


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_words_match(texts, size):
    _, hashes, _ = Words(pa.array(texts * 2, pa.string())).windows(size)
    token_lists = map(NON_SPACE.findall, texts * 2)
    ngrams = [
        tuple(w[i : i + size]) for w in token_lists for i in range(len(w) - size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_long_word_hashes_depend_on_all_bytes_and_chunk_order():
    a, b = "a" * 8, "b" * 8
    variants = [
        a + a + b,
        a + b + a,
        b + a + a,
        a * 3,
        a * 3 + "\x00",
        a * 2 + "a" * 7 + "c",
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_rebatching_is_independent_of_input_batch_size():
    docs = table([(doc_id, "x" * (doc_id * 37 % 200)) for doc_id in range(100)])
    sizes = [
        [len(b) for b in rebatch_by_size(docs.to_batches(size), 1000)]
        for size in (1, 7, 100)
    ]
    assert sizes[0] == sizes[1] == sizes[2]
    assert sum(sizes[0]) == 100 and len(sizes[0]) > 5


def test_responses_preserve_request_order():
    keys = np.arange(1000, dtype=np.int64)
    shards = keys * 7919 % 300
    requests = Exchange(300, 1, (np.int64,)).sliced(0, shards, keys)
    slices = pa.table(requests, ["block", "shard", "payload"])[::-1]
    received, bounds = unpack_payloads(slices["payload"], np.int64)
    responses = unpack_responses(
        shards, pack_responses(slices, -received, bounds), np.int64
    )
    assert responses.tolist() == (-keys).tolist()
