from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from annals.llm.jobs import read_table
from annals.llm.logistic import Features, fit_classifier
from annals.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.corpus import (
    NON_SPACE,
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted,
    random_sentence,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def compute_expected_counts(text):
    words = NON_SPACE.findall(text)
    lines = [line for line in text.split("\n") if NON_SPACE.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n\na\n \na \na\r\nb\na",
        "x x x x",
        "#*$%&|<> !?@",
        random_sentence(1, 49),
        random_sentence(1, 50),
        f"{random_sentence(2, 25)} {random_sentence(3, 50)} {random_sentence(2, 25)}",
        f"{random_sentence(2, 25)} {random_sentence(3, 49)} {random_sentence(2, 25)}",
        random_sentence(4, 120_000, vocabulary=100),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (1, texts[-3]), (1, texts[-3])]
    docs = add_conflicting_columns(
        make_df(spark, rows), "kept", "n_words", "quality", "size", "ticket"
    )
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert compute_expected_counts(row.text or "").items() <= row.asDict().items()
        assert (row.kept, row.quality_probability) == (not row.base_failed, 0.5)
    assert score_quality(make_df(spark, []), model).collect() == []


def test_tolerates_null_duplicate_conflicting_and_unmatched_labels(spark):
    low_quality = [random_sentence(seed, 60).replace(" ", "### ") for seed in range(10)]
    docs = make_df(
        spark,
        enumerate(
            [*low_quality, *(random_sentence(seed, 60) for seed in range(10, 30)), None]
        ),
    )
    labels = [(doc_id, int(doc_id >= 10), None) for doc_id in range(1, 29)]
    labels += [
        (None, 1, 1),
        (1, 1, None),
        (12, 1, 0),
        (12, 1, 0),
        (30, None, 0),
        (777, 0, 1),
    ]
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    kept_rows = score_quality(docs, model).where("kept").collect()
    assert sorted(row.doc_id for row in kept_rows) == list(range(10, 30))


def test_saved_model_scores_identically_and_cannot_be_overwritten(spark, tmp_path):
    docs = make_df(
        spark, [(n, random_sentence(n, 60) + " ###" * 9 * (n % 2)) for n in range(30)]
    )
    labels = spark.createDataFrame(
        [(n, 1 - n % 2, 0) for n in range(20)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs, labels)
    path = str(tmp_path / "model")
    model.save(spark, path)
    scored = score_quality(docs, QualityModel.load(spark, path))
    assert collect_sorted(scored) == collect_sorted(score_quality(docs, model))
    assert scored.where("kept").count() == 15
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_drops_low_quality_and_toxic_but_keeps_clean_held_out_documents(
    spark, larger_dir
):
    docs, labels = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = fit_quality_model(docs, labels.where(~is_held_out))
    scored = score_quality(docs.join(labels.where(is_held_out), "doc_id"), model)
    by_label = scored.where("NOT base_failed").groupBy("quality", "toxic")
    keep_rates = {
        row[:2]: row[2] for row in by_label.agg(avg(col("kept").cast("int"))).collect()
    }
    assert keep_rates[1, 0] > 0.99
    assert max(keep_rates[0, 0], keep_rates[0, 1]) < 0.01
    assert keep_rates[1, 1] < 0.15


def test_probabilities_are_calibrated_under_noisy_labels():
    rng = np.random.default_rng(1)
    has_marker = rng.random(3000) < 0.5
    texts = [
        random_sentence(seed, 12, 30) + " qqq" * bool(flag)
        for seed, flag in enumerate(has_marker)
    ]
    labels = (rng.random(3000) < np.where(has_marker, 0.8, 0.3)).astype(float)
    classifier = fit_classifier(Features.of(pa.array(texts[:2000])), labels[:2000])
    probabilities = classifier.probability(Features.of(pa.array(texts[2000:])))
    for bin_indices in np.array_split(np.argsort(probabilities), 2):
        assert (
            abs(probabilities[bin_indices].mean() - labels[2000:][bin_indices].mean())
            < 0.07
        )
