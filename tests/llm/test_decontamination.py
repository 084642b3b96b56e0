import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm import jobs, jobs_sql
from annals.llm.arrays import mix64
from annals.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    ALPHANUMERIC,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    run_sql,
    ascii_lower,
    make_df,
    random_words,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)
from tests.support import configured

BENCHMARK_COLUMNS = ("item_id", "text")
WORDS = st.lists(st.integers(1, 3), max_size=12)


def brute_force_contamination(text, items):
    words = ALPHANUMERIC.findall(ascii_lower(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = ALPHANUMERIC.findall(ascii_lower(item_text))
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
    )


@settings(database=None, deadline=None)
@given(WORDS, WORDS.filter(len), WORDS)
def test_shared_span_always_yields_matching_fingerprint(prefix, shared, suffix):
    def get_fingerprints(words):
        hashes = mix64(np.array(words, np.uint64))
        return set(zip(*winnow(hashes, np.array([0, len(words)]), len(shared))))

    [(position, fingerprint)] = get_fingerprints(shared)
    assert (position + len(prefix), fingerprint) in get_fingerprints(
        prefix + shared + suffix
    )


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_matches_brute_force(spark, conf):
    question = random_words(1, 40)
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[20:] + random_words(2, 9))),
        (3, "la " * 14),
    ]
    items += [(20 + size, random_sentence(size, size)) for size in range(2, 10)]
    items += [
        (4, "one"),
        (4, "one"),
        (5, None),
        (6, "?!"),
        (None, random_sentence(30, 12)),
    ]
    items += [(7, random_sentence(31, 60, vocabulary=2))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"x {' '.join(question[i : i + n])} y"
            for i in range(0, 31, 3)
            for n in (9, 10)
        ),
        ", ".join(question).upper(),
        "_".join(question[:15] + ["changed"] + question[16:]),
        *(
            f"{random_sentence(size, size)}. {random_sentence(size, size - 1)}"
            for size in range(2, 10)
        ),
        "la " * 9,
        "la " * 30,
        random_sentence(30, 20),
        random_sentence(32, 3000, vocabulary=2),
        random_sentence(33, 20_000) + " " + " ".join(question[-10:]),
    ]
    rows = [*enumerate(texts), (None, texts[-3]), (0, texts[-4]), (0, texts[-4])]
    docs = add_conflicting_columns(
        make_df(spark, rows), "document", "item_id", "n_words", "start"
    )
    benchmark = add_conflicting_columns(
        make_df(spark, items, BENCHMARK_COLUMNS), "doc_id", "anchors"
    )
    with configured(spark, conf):
        result = find_contamination(docs, benchmark).collect()
        clean_df = drop_contaminated(docs, benchmark)
        assert clean_df.columns == docs.columns
        actual_clean = [tuple(row[:2]) for row in clean_df.collect()]

    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            [i for span in r.spans for i in range(*span)],
            r.item_ids,
        )
        for r in result
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    expected_clean = [
        row for row, (_, _, n_hit, _, _) in zip(rows, expected) if not n_hit
    ]
    assert sorted(actual_clean, key=repr) == sorted(expected_clean, key=repr)


def test_empty_tables(spark):
    one_row, no_rows = [(1, "a b")], []
    assert (
        find_contamination(
            make_df(spark, no_rows), make_df(spark, one_row, BENCHMARK_COLUMNS)
        ).collect()
        == []
    )
    result = find_contamination(
        make_df(spark, one_row), make_df(spark, no_rows, BENCHMARK_COLUMNS)
    )
    assert collect_sorted(result) == [(1, 2, 0, [], [])]


def test_job_matches_reference_sql(spark, sample_dir):
    result = collect_sorted(jobs.benchmark_contamination(spark, sample_dir))
    assert result == run_sql(jobs_sql.BENCHMARK_OVERLAP, sample_dir)
    assert any(row[-1] for row in result)
