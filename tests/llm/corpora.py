"""Small synthetic text corpora for tests."""

import random
import string

import pyarrow.parquet as pq

from tastevin.runtime import create_small_table

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One two",
    "1234 !!",
    "É é 𝒜 😀\x00 x\u00a0y",
    "a " * 3000,
]


class TextGenerator:
    """Generates seeded random text from a synthetic vocabulary."""

    def __init__(self, seed=0, letters="abcdefghiklmnoprstu", vocabulary=3000):
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 8) for _ in range(vocabulary))
        self.vocabulary = [
            "".join(self.random.choices(letters, k=length)) for length in lengths
        ]

    def words(self, n_words):
        return self.random.choices(self.vocabulary, k=n_words)

    def text(self, n_words):
        return " ".join(self.words(n_words))

    def edited(self, text, n_edits):
        """Return ``text`` with ``n_edits`` words replaced at random."""
        words = text.split()
        for i in self.random.sample(range(len(words)), n_edits):
            (words[i],) = self.words(1)
        return " ".join(words)


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(3)


def pages(spark, rows):
    """Create a multi-partition DataFrame with ``page_id``, ``url`` and ``html`` columns."""
    return create_small_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
