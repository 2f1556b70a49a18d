"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import os
import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu dal men pir sol".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!!! ???",
    "12 34",
    "x",
    "\x00",
    "İ ß 😀 中文 é z",
    "y" * 5_000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = "row document node score matches lines dropped text_hash template host length share ids n".split()


class ZipfTextGenerator:
    """Generates random words whose frequencies follow Zipf's law."""

    def __init__(
        self, seed: int = 0, syllables: list[str] = SYLLABLES, n_words: int = 3_000
    ):
        self.random = random.Random(seed)
        self._words = [
            "".join(self.random.choices(syllables, k=self.random.randint(2, 4)))
            for _ in range(n_words)
        ]
        self._weights = list(accumulate(1 / (rank + 5) for rank in range(n_words)))

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, cum_weights=self._weights, k=count)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Apply `n_edits` random word deletions, substitutions or insertions to the text."""
        words = text.split()
        for _ in range(n_edits):
            index, (n_removed, n_added) = self.random.randrange(
                len(words)
            ), self.random.choice([(1, 0), (1, 1), (0, 1)])
            words[index : index + n_removed] = self.words(n_added)
        return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs or auto-numbered texts, with extra columns to test name clashes."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", pairs))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]})


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering edge case texts, an exact duplicate, one ID with two texts, and null IDs."""
    duplicate_id_rows = [
        (first_id, "said twice"),
        (first_id, "said twice"),
        (first_id, "other words"),
    ]
    return [
        *duplicate_id_rows,
        (None, "no id"),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, start=first_id + 1),
    ]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
