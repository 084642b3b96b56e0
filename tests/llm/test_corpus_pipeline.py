import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from annals.llm.chunks import read_tokenizer
from annals.llm.jobs import PIECE_MODEL, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_sentence,
    table,
    add_conflicting_columns,
    write_tables,
)

PASSAGE = random_sentence(1000, 55)
QUESTION = random_sentence(1001, 12)
CLEAN = {i: random_sentence(i, 100) for i in range(40)}
JUNK = {100 + i: random_sentence(100 + i, 80).replace(" ", "$$$ ") for i in range(20)}
# The insult is synthetic test data.
TOXIC = {200 + i: random_sentence(200 + i, 90) + " you blockhead" for i in range(20)}
SHORT = {300 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
DUPLICATES = {400: CLEAN[1], 401: CLEAN[2] + " and a little more"}
SHARED_PASSAGE_DOCS = {
    500: f"{random_sentence(500, 90)} {PASSAGE}",
    501: f"{PASSAGE}\n{random_sentence(501, 90)}",
}
EXCERPT = {502: PASSAGE}
CONTAMINATED = {600: f"{random_sentence(600, 90)} {QUESTION}"}
LONG = {700: random_sentence(700, 40_000)}
CORPUS = (
    CLEAN
    | JUNK
    | TOXIC
    | SHORT
    | DUPLICATES
    | SHARED_PASSAGE_DOCS
    | EXCERPT
    | CONTAMINATED
    | LONG
)


def write_corpus(data_dir, rows):
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    labelled_ids = [doc_id for doc_id in CLEAN | JUNK | TOXIC if doc_id % 10]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id not in JUNK) for doc_id in labelled_ids],
        "toxic": [int(doc_id in TOXIC) for doc_id in labelled_ids],
    }
    return write_tables(
        data_dir,
        documents=table(rows).append_column("n_chars", lengths),
        labels=pa.table(labels),
        benchmark=table([(1, QUESTION)], ("item_id", "text")),
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, CORPUS.items())
    docs = add_conflicting_columns(
        read_table(spark, data_dir, "documents"), "kept", "n_words", "document"
    )
    input_dtypes, remaining_ids = docs.dtypes, set(CORPUS)
    dropped_by_stage = [JUNK | TOXIC | SHORT, DUPLICATES, EXCERPT, CONTAMINATED]
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= set(dropped)
        assert docs.dtypes == input_dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)

    expected = {doc_id: CORPUS[doc_id] for doc_id in remaining_ids} | {
        501: random_sentence(501, 90)
    }
    assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert docs.where("n_chars != length(text) OR kept != 2 * doc_id").isEmpty()
    tokenizer = SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))
    encoded = corpus_pipeline.encode_documents(spark, docs, data_dir).collect()
    assert {row.doc_id: tokenizer.decode(row.ids) for row in encoded} == expected


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, CLEAN[1]), (1, CLEAN[1]), (None, CLEAN[2]), (None, None)], [1, None]),
    ],
    ids=["no rows", "repeated rows and null ids"],
)
def test_end_to_end_on_edge_case_tables(spark, tmp_path, rows, expected):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    assert sorted((row.doc_id for row in result), key=repr) == expected
