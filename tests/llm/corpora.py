"""Small synthetic corpora and helpers for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "line line_no root gone parts found key body entry range ids data start spans cell row block"
    " owner score n_tokens component_id a b _salt _next _right_doc_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "x",
    "\x00",
    "12 345 !!",
    "two  words",
    "\u00a0no\u2003break\u0085 \u3000 spaces \u00a0 ",
    "ÀÉÎ İstanbul STRASSE ß ΟΔΟΣ e\u0301 \u0301",
    "漢字とかな 😀😀 \U0010ffff",
    "\n\nblank lines\r\n\r\n  around  \n",
    "it's <|endoftext|> and <| next piece |> inside",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words, with almost no word overlap between seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.2) for word in words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[pos : pos + n_removed] = [f"z{seed}z{i}"] * n_added
    return " ".join(words)


def assign_doc_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair texts with unique random ids, including negative ids and ids that exceed 32 bits."""
    ids = random.Random(seed).sample(range(-len(texts), 2 * len(texts)), len(texts))
    return [
        (doc_id * (1 + (doc_id % 5 == 0) * 2**40), text)
        for doc_id, text in zip(ids, texts)
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that test for name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def read_stored_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a Parquet table as row tuples."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
