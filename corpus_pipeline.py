"""Pipeline that converts raw documents to token IDs for language model training.

Cheap filters run first to reduce the input to the corpus-wide stages. Each stage consumes the full
output of the previous one, and all but the last return documents. Every stage processes texts
without truncation, treats null text as empty, and returns an empty result for an empty table.
Extra columns, regardless of name, pass unchanged through all but the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from annals.llm.chunks import read_tokenizer
from annals.llm.decontamination import drop_contaminated
from annals.llm.jobs import PIECE_MODEL, verify_piece_round_trip, read_table
from annals.llm.near_dedup import drop_near_duplicates
from annals.llm.quality import fit_quality_model, score_quality
from annals.llm.substring_dedup import remove_duplicate_substrings
from annals.llm.tasks import columns_except
from annals.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, junk or toxic documents using a model fit on the labelled documents.

    Null and empty texts count as short. Only the text is scored, so duplicate rows are kept or
    dropped together.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(training_docs, labels)
    wrapped = docs.select("text", struct(*columns_except(docs, [])).alias("document"))
    return score_quality(wrapped, model).where("kept").select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Rows with no words or a null ID are kept. Rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word span, dropping documents that lose all words.

    Duplicate rows of at least 20 words are therefore reduced to one. Shorter texts are never
    modified, and rows with a null ID are ordered last.
    """
    metadata = struct(*columns_except(docs.withColumn("text", lit("")), []))
    deduped = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata.alias("document")), window=20
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    remaining_docs = deduped.where("n_removed = 0 OR n_removed < n_words")
    return remaining_docs.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that shares ten consecutive words with a benchmark item.

    Each row is checked independently, even if its ID is null or duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), span=10)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and verify that they decode to the original.

    Returns one row per input row; null or empty text produces no token IDs.
    """
    return verify_piece_round_trip(docs, read_tokenizer(PIECE_MODEL))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return STAGES[-1][1](spark, docs, sf_dir)
