"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row block spans size count part rank start length digest score shard slot component nth n_tokens _salt _hash"
).split()


def make_documents_df(spark, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


class TextGenerator:
    """Generate random text with Zipf-distributed word frequencies."""

    def __init__(self, seed: int, vocabulary: int = 3000):
        self.random = random.Random(seed)
        syllables = [
            "ba",
            "ke",
            "li",
            "mo",
            "nu",
            "ré",
            "sö",
            "ta",
            "vi",
            "zu",
            "Ñe",
            "Po",
        ]
        self._words = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(vocabulary)
        ]
        self._weights = [1 / rank for rank in range(1, vocabulary + 1)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for word in self.words(num_edits):
            words[self.random.randrange(len(words))] = word
        return " ".join(words)
