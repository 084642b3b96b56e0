"""Predefined jobs that each apply one operator to a table in a directory and return per-row results.

Jobs summarize texts, spans and files as counts and digests. Use the operators for the full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from annals.llm.chunks import read_tokenizer
from annals.llm.decontamination import find_contamination
from annals.llm.near_dedup import near_duplicate_groups
from annals.llm.piece_transducer import encode_pieces
from annals.llm.prefix_counts import max_prefix_length, token_count, with_prefix_counts
from annals.llm.quality import fit_quality_model, score_quality
from annals.llm.sharding import SlotMapStore, shard_documents
from annals.llm.substring_dedup import remove_duplicate_substrings
from annals.llm.suffix_tree import fit_suffix_tree
from annals.llm.tasks import sanitize_text
from annals.llm.token_files import read_token_files, write_token_files
from annals.llm.warc import extract_pages, read_archives, write_archives
from annals.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on an 80% split.

    The remaining 20% are flagged ``held_out``; their scores measure performance on unseen text.
    """
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_texts(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = fit_suffix_tree(docs.where("NOT held_out"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Deduplicate substrings and report each document's removed word count and output digest."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_duplicate_substrings(read_texts(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def slot_sharding(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of similar byte size. ``slot`` is the position within a shard."""
    docs = read_texts(spark, data_dir).withColumn("text_crc32", crc32(sanitize_text()))
    slot_map_store = SlotMapStore(spark, create_scratch_folder(spark, "slots").path)
    return shard_documents(docs, slot_map_store, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, then score and classify all documents."""
    docs = read_texts(spark, data_dir)
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "toxic_probability",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, span: int = 10
) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_texts(spark, data_dir), benchmark, span).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group near-duplicate documents and mark the first in each group as kept."""
    return near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words, threshold=0.8
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Report each document's token count and how many characters fit within ``limit`` tokens."""
    return with_prefix_counts(
        read_texts(spark, data_dir), read_tokenizer(tokenizer)
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > limit).alias("over_limit"),
        max_prefix_length(limit).alias("fitting_chars"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to token files, read them back and summarize each document."""
    path = create_scratch_folder(spark, "tokens").child("files")
    write_token_files(
        read_texts(spark, data_dir), path, read_tokenizer(tokenizer), end_id
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode every document as SentencePiece ids, and decode them again."""
    return verify_piece_round_trip(read_texts(spark, data_dir), read_tokenizer(model))


def verify_piece_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Return each document's piece ids, decoded-text digest, and whether its text round-trips."""
    decoded_df = encode_pieces(docs.select("doc_id", "text"), model, decode=True)
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == sanitize_text()).alias("round_trip"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each page."""
    path = create_scratch_folder(spark, "warc").child("archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    pages = extract_pages(read_archives(spark, path))
    digest = coalesce(sha2("html", 256), "payload_digest")
    return pages.withColumn("payload_digest", digest).drop("url", "html")
