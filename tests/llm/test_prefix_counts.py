import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from annals.llm import jobs
from annals.llm.chunks import read_tokenizer
from annals.llm.prefix_counts import (
    PrefixCounter,
    max_prefix_length,
    token_count,
    truncated,
    with_prefix_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aeinrstlvAT'1.!<|> \n",
    "ing",
    "<|endoftext|>",
    "İ",
    "é",
    "\u0301",
    "\u00a0",
]
TEXT_FRAGMENTS += [*"\u0323\u0308\u1112\u1161\u11ab\u0338=\u212b"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="module")
def count(tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixCounter(tokenizer)


@settings(database=None, deadline=None, max_examples=400)
@given(TEXTS)
def test_prefix_counts_match_reference_tokenizer(counter, count, text):
    prefix_counts = np.cumsum([0, *counter.steps([text])[0]])
    assert prefix_counts.tolist() == [count(text[:end]) for end in range(len(text) + 1)]


@pytest.mark.parametrize(
    "part",
    ["préféré", "한국어문장", "việt", "it'ś!'ré≠", "e" + "\u0301\u0323" * 150],
    ids=["accents", "hangul", "two accents", "contractions", "piled marks"],
)
def test_prefix_counts_are_exact_inside_decomposed_characters_in_long_words(
    counter, count, part
):
    # Synthetic input: NFD-decomposed text with no spaces.
    text = unicodedata.normalize("NFD", part * 100)[:500]
    prefix_counts = np.cumsum([0, *counter.steps([text])[0]])
    assert prefix_counts.tolist() == [count(text[:end]) for end in range(len(text) + 1)]


def test_prefix_counts_for_edge_case_rows(spark, tokenizer, count):
    texts = [*EDGE_CASE_TEXTS, random_sentence(1, 30_000), "e\u0301" * 2000]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = add_conflicting_columns(make_df(spark, rows), "prefix_counts")
    result = with_prefix_counts(docs, tokenizer).collect()
    assert len(result) == len(rows)
    for row in result:
        text = row.text or ""
        prefix_ends = [*range(min(len(text), 250)), len(text) // 2, len(text)]
        assert len(row.prefix_counts) == len(text) + 1
        assert [row.prefix_counts[end] for end in prefix_ends] == [
            count(text[:end]) for end in prefix_ends
        ]
    assert with_prefix_counts(make_df(spark, []), tokenizer).collect() == []


def test_stored_prefix_counts_support_token_budgets_without_tokenizer(
    spark, tmp_path, tokenizer, count
):
    text = "Unbelievably, the international cafe\u0301 isn't understanding 12 words."
    with_prefix_counts(make_df(spark, [(1, text)]), tokenizer).write.parquet(
        str(tmp_path / "tables")
    )
    stored = spark.read.parquet(str(tmp_path / "tables"))
    budgets = range(count(text) + 2)
    for budget, prefix in zip(budgets, stored.select(*map(truncated, budgets)).first()):
        assert (
            prefix
            == text[
                : max(
                    end for end in range(len(text) + 1) if count(text[:end]) <= budget
                )
            ]
        )
    result = stored.select(
        token_count(), token_count(9), token_count(999), max_prefix_length(-1)
    )
    assert tuple(result.first()) == (count(text), count(text[:9]), count(text), None)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        with_prefix_counts(make_df(spark, []), read_tokenizer("byte_bpe_50k.json"))


def test_job_matches_reference_tokenizer(spark, sample_dir, count):
    texts = collect_sorted(jobs.read_texts(spark, sample_dir))
    result = collect_sorted(jobs.token_counts(spark, sample_dir))
    for (doc_id, text), row in zip(texts, result, strict=True):
        assert row[:4] == (
            doc_id,
            len(text.encode()),
            num_tokens := count(text),
            num_tokens > 2048,
        )
        assert row[4] == len(text) or count(text[: row[4]]) <= 2048 < count(
            text[: row[4] + 1]
        )
