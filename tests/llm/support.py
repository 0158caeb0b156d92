"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "ends in spaces  ",
    "they're  spaced \t out\r\nand\u00a0\u2003 wide \u3000x",
    "ÄÖÜ straße İstanbul ǅ",
    "日本語のテキスト 😀😀 привет мир",
    "nul\x00byte \x1c\x1f \x85 12345 <|endoftext|>",
]


def random_text(rng: random.Random, words: int, alphabet: str = "etaoinshrdlu") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def create_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(num_partitions)


def read_sample_column(data_dir, table_name, column):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")[column].to_pylist()


def collect_by_doc_id(df, *columns):
    """Collect one column's values, or tuples for multiple columns, ordered by ``doc_id`` with nulls last."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0]),
    )
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in sorted_rows]
