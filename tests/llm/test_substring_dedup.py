import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from annals.llm import jobs, jobs_sql
from annals.llm.substring_dedup import (
    COUNTERS_PER_WINDOW,
    estimate_counts,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    SMALL_BLOCKS_CONF,
    NON_SPACE,
    EDGE_CASE_TEXTS,
    RELAY_CONF,
    run_sql,
    make_df,
    sort_in_corpus_order,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)
from tests.support import configured


def brute_force_substring_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sort_in_corpus_order(rows):
        words, removed_positions = NON_SPACE.findall(text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(words), len(removed_positions)))
    return results


@pytest.mark.parametrize(
    "window, conf", [(2, SMALL_BLOCKS_CONF), (20, SMALL_BLOCKS_CONF), (20, RELAY_CONF)]
)
def test_matches_brute_force_over_many_blocks(spark, window, conf):
    passage = random_sentence(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_sentence(n, 100)}\n{passage} \t{random_sentence(-n - 99, n)}"
            for n in range(2, 40)
        ),
        passage.upper(),
        passage.replace(" ", "\r\n"),
        random_sentence(1, 19),
        random_sentence(1, 20),
        "again " * 50,
        random_sentence(50, 12_000) + " " + random_sentence(50, 500),
    ]
    rows = [(1000 - 7 * i, text) for i, text in enumerate(texts)]
    rows += [(5, random_sentence(60, 30))] * 2 + [
        (5, random_sentence(61, 30)),
        (None, random_sentence(61, 45)),
    ]
    with configured(spark, conf):
        result = remove_duplicate_substrings(make_df(spark, rows), window).collect()
    actual = [
        (r.doc_id, NON_SPACE.findall(r.text), r.n_words, r.n_removed) for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, window), key=repr
    )


def test_duplicate_and_null_ids_do_not_skew_partitions(spark):
    texts = [
        f"{random_sentence(n, 100)} {random_sentence(1000 + n % 7, 30)}"
        for n in range(300)
    ]
    rows = [(None if i % 2 else 5, text) for i, text in enumerate(texts)]
    with configured(spark, SMALL_BLOCKS_CONF):
        result = remove_duplicate_substrings(make_df(spark, rows)).withColumn(
            "task", spark_partition_id()
        )
        result = result.collect()
    assert np.bincount([row.task for row in result]).max() < len(rows) / 5
    actual = [
        (r.doc_id, NON_SPACE.findall(r.text), r.n_words, r.n_removed) for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, 20), key=repr
    )


def test_preserves_whitespace_and_other_columns(spark):
    docs = make_df(spark, [(1, " a  b\tc\n"), (2, "x\n\na b c \ty\n"), (3, "a b c")])
    result = remove_duplicate_substrings(
        add_conflicting_columns(docs, "n_words", "start"), window=3
    )
    assert collect_sorted(
        result.select("doc_id", "text", "n_words", "start", "block", "`a.b``c`")
    ) == [
        (1, " a  b\tc\n", 3, 2, 2, 2),
        (2, "x\n\ny\n", 5, 4, 4, 4),
        (3, "", 3, 6, 6, 6),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).collect() == []


def test_sketch_never_underestimates_and_rarely_overestimates():
    codes = np.random.default_rng(1).integers(0, 400_000, 100_000).astype(np.uint32)
    exact_counts = np.bincount(codes)[codes]
    ones = np.ones(len(codes), np.uint8)
    assert (estimate_counts(codes, ones, width=1000) >= exact_counts).all()
    full_width_estimates = estimate_counts(
        codes, ones, COUNTERS_PER_WINDOW * len(codes)
    )
    assert (full_width_estimates >= exact_counts).all()
    assert (full_width_estimates[exact_counts == 1] > 1).mean() < 0.003


def test_texts_are_scanned_and_shuffled_once(spark, sample_dir):
    result = jobs.substring_dedup(spark, sample_dir)
    assert collect_sorted(result) == run_sql(jobs_sql.TEXTS_WITHOUT_REPEATS, sample_dir)
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
