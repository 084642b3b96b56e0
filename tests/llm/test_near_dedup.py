import random
from itertools import combinations

import numpy as np
import pytest

from annals.llm import jobs, jobs_sql, tiles
from annals.llm.near_dedup import MinHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    NON_SPACE,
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

SMALL_TILES_CONF = {**NO_BROADCAST_CONF, "spark.annals.llm.partWeight": "6000"}


def brute_force_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = NON_SPACE.findall(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (d, len(shingles[d]), min(groups[d]), d == min(groups[d])) for d in shingles
    )


def apply_random_edits(words, seed, num_edits):
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize("conf", [{}, SMALL_TILES_CONF], ids=["one tile", "many tiles"])
def test_matches_brute_force(spark, conf):
    base_words = random_words(1, 120)
    chain_words = random_words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        # A large cluster of near duplicates, with some just above and some just below the threshold.
        *(apply_random_edits(base_words, seed, 1) for seed in range(30)),
        *(apply_random_edits(base_words, seed, 2 + seed % 3) for seed in range(30, 60)),
        *[" ".join(base_words)] * 20,
        # A transitive chain of matches whose first and last documents share no shingles.
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)),
        # 40 of 50 shingles is exactly the threshold, and 39 of 49 is below it.
        *(random_sentence(3, count) for count in (44, 54)),
        *(random_sentence(4, count) for count in (43, 53)),
        *(random_sentence(5, count) for count in (9000, 10_000)),
        *(
            f"{random_sentence(6, 80)} {random_sentence(seed, 25)}"
            for seed in range(100, 130)
        ),
    ]
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    with configured(spark, conf):
        assert collect_sorted(
            near_duplicate_groups(make_df(spark, rows))
        ) == brute_force_near_dedup(rows, 5)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rows = [
        (seed, f"{random_sentence(0, 100)} {random_sentence(seed, 18)}")
        for seed in range(1, 80)
    ]
    monkeypatch.delattr(tiles, "_straggler_tiles")
    with configured(spark, SMALL_TILES_CONF):
        assert collect_sorted(
            near_duplicate_groups(make_df(spark, rows))
        ) == brute_force_near_dedup(rows, 5)


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    text = random_sentence(1, 50)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text + " more"),
        (3, text + " more"),
        (4, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows), "digest", "first", "group", "kept"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped.select("doc_id", "kept")) == [
        (2, 4),
        (2, 4),
        (4, 8),
        (None, None),
    ]


def test_empty_table_returns_empty_result(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [800, 950, 1000])
def test_odd_sketches_estimate_jaccard_within_expected_error(shared):
    minhash = MinHash()
    unions = np.random.default_rng(1).integers(0, 2**63, (500, 1000)).astype(np.uint64)
    set_size = (1000 + shared) // 2
    signatures = [
        minhash.sample(list(sets))
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    ]
    estimates = minhash.similarity(*map(minhash.odd_sketches, signatures))
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.005)
    assert estimates.std() == pytest.approx(
        minhash.standard_error(shared / 1000), rel=0.15
    )
    assert (
        (minhash.band_keys(signatures[0]) == minhash.band_keys(signatures[1]))
        .any(axis=1)
        .all()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    result = collect_sorted(jobs.near_duplicates(spark, sample_dir))
    assert result == run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
