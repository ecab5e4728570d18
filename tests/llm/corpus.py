"""Small test corpora and helpers. All texts, names and identifiers in this package are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, num_words, vocab_size=5000):
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bakodurizp")
    return " ".join(
        "q" + str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "  Two  Words\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 ﬁn 😀 𒀀 no\u00a0break line\u2028end \x00 ▁mark\x0b\x0c\x1c",
    "it's <|endoftext|> 12,345.6 #tag <b>50%</b> & $5 | *",
    "x" * 30_000,
]


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def load_sample_texts(data_dir, table_name="documents"):
    """Read a Parquet table into a dict mapping its first column (ID) to its second (text)."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[1].to_pylist()))
