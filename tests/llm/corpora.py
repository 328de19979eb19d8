"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lapsewatch.workspace import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket carried component_id count digest key n_words position removed score shard size "
    "slot spans tile tokens weight _slice"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, length, vocabulary=5000):
    """Generate a list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    """Create a (doc_id, text) DataFrame with three partitions and extra conflicting columns."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df).repartition(3)


def read_parquet_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def generate_overlapping_documents(seed, num_docs, vocabulary=5000):
    """Generate documents that mix random words with slices of a few shared passages."""
    rng = random.Random(seed)
    passages = [random_words(rng.random(), 120, vocabulary) for _ in range(4)]
    rows = []
    for doc_id in rng.sample(range(-num_docs, num_docs), num_docs):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(100)
            words += rng.choice(passages)[start : start + rng.randint(1, 60)]
            words += random_words(rng.random(), rng.randint(0, 30), vocabulary)
        rows.append((doc_id, "".join(word + rng.choice("       \n") for word in words)))
    return rows


def make_edge_case_documents():
    """Return nulls, blanks, duplicate texts and ids, and repetitive, non-ASCII and long texts."""
    passage = " ".join(random_words(1, 150))
    long_text = " ".join(random_words(2, 60_000))
    return [
        (None, passage),
        (-(2**63), "short text"),
        (2**63 - 1, "SHORT\ttext "),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, passage),
        (5, passage),
        (5, passage),
        (6, "  " + passage.replace(" ", "\n\t ") + " tail"),
        (7, " ".join(random_words(3, 90))),
        (7, " ".join(random_words(3, 90)[:50] + random_words(4, 20))),
        (8, "la " * 500),
        (9, "la " * 13),
        (10, "a" * 1000),
        (11, "é 漢字 \x00 😀 " * 60),
        (12, "É 漢字 \x00 😀 " * 60),
        (13, long_text),
        (14, "start " + long_text[200_003:230_000]),
        (15, None),
    ]
