"""Small test corpora and helpers for the text operators. All texts are synthetic."""

import os
import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Settings that trigger the large-corpus code paths with only a few dozen rows.
SMALL_BLOCKS_CONF = {"spark.annals.llm.blockBytes": "30000"}
RELAY_CONF = {
    "spark.annals.llm.blockBytes": "12000",
    "spark.annals.llm.directShards": "4",
    "spark.annals.llm.mostTasks": "4",
}
NO_BROADCAST_CONF = {
    "spark.annals.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "tabs\tand\nlines\r\nand\x0bmore \n\n  end  ",
    "no\u00a0break \u00a0 \u2003em\u3000 wide\u0085 \x1c\x1f\x00nul",
    "Été İstanbul ΟΔΟΣ Straße ẞ \u212b ﬁn",
    "cafe\u0301 a\u0323\u0307 \u1112\u1161\u11ab \u0301 x\u0344",
    "日本語の文。 \U0001f600\U0001f468\u200d\U0001f469 \U000e0041\ufffd",
    "it's we're I'LL they'd 'r 'rr ''s 3.14 1000000 a1b2",
    "a<|endoftext|>b !<|startoftext|>! <|endoftext|> <|ENDOFTEXT|> <|endoftext <s> </s> <unk> </w>",
    "mark▁ed ▁ ▁▁  x <0x41>",
    "a" * 3000,
    " " * 67 + "indented" + "!" * 41,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sort_in_corpus_order(rows):
    """Sort rows by ID (nulls last), then by text checksum, then by text."""

    def sort_key(doc_id, text):
        return doc_id is None, doc_id, zlib.crc32(text.encode()), text

    return sorted(rows, key=lambda row: sort_key(row[0], row[1] or ""))


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words. Different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "so", "ku", "mä", "lo", "vi", "the", "ing"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def random_sentence(seed: int, count: int, vocabulary: int = 5000) -> str:
    return " ".join(random_words(seed, count, vocabulary))


def table(rows, columns=("doc_id", "text")) -> pa.Table:
    """Build an Arrow table with one integer column followed by string columns."""
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_df(spark, rows, columns=("doc_id", "text")):
    return spark.createDataFrame(table(rows, columns)).repartition(3)


def add_conflicting_columns(docs, *names):
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    common_names = ["old", "new", "block", "key", "a.b`c"]
    return docs.withColumns(
        {name: docs[docs.columns[0]] * 2 for name in [*common_names, *names]}
    )


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        for file in os.listdir(data_dir):
            conn.read_parquet(os.path.join(data_dir, file)).create_view(Path(file).stem)
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return sorted(conn.sql(sql).fetchall())


def collect_sorted(df) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()), key=lambda row: (row[0] is None, row[0], repr(row))
    )
