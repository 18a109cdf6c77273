"""Token counts, computed once per text and tokenizer and cached across runs."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, make_valid_utf8, octet_length, sha2, unhex

from mastmeter.llm.documents import limit_arrow_batch_size, text_or_empty
from mastmeter.llm.tokenizer import Tokenizer
from mastmeter.llm.words import iter_sliced_batches
from mastmeter.operators.joins import fits_broadcast, lookup
from mastmeter.schemas import BINARY, LONG, columns
from mastmeter.sources import files
from mastmeter.sources.scratch import Steps, materialize

_COUNTS_SCHEMA = columns(digest=BINARY, n_tokens=LONG)


@dataclass(frozen=True)
class TokenCountCache:
    """A Parquet table of (text digest, n_tokens), partitioned by tokenizer digest."""

    spark: SparkSession
    path: str
    tokenizer: Tokenizer

    @property
    def _folder(self) -> str:
        return f"{self.path.rstrip('/')}/tokenizer={self.tokenizer.digest}"

    def read(self) -> DataFrame:
        """Read the cached counts. Concurrent cache misses can duplicate a digest, but always with the same count."""
        if not files.exists(self.spark, self._folder):
            return files.create_empty_df(self.spark, _COUNTS_SCHEMA)
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(self._folder)

    def add(self, texts: DataFrame) -> None:
        """Tokenize (digest, text) rows and append their token counts to the cache."""
        tokenizer = self.tokenizer

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode = None
            for batch in iter_sliced_batches(batches):
                encode = encode or tokenizer.encoder()
                yield pa.record_batch(
                    {
                        "digest": batch["digest"],
                        "n_tokens": encode(batch["text"]).lengths,
                    }
                )

        with limit_arrow_batch_size(self.spark):
            texts.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA).write.mode(
                "append"
            ).parquet(self._folder)


def count_tokens(docs: DataFrame, cache: TokenCountCache) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) per row. Only distinct uncached texts are tokenized and added to the cache.

    Texts are normalized only in ways that cannot affect tokenization: null is treated as empty (0 tokens), and invalid
    UTF-8 becomes U+FFFD. Long texts are not truncated. Returns one row per input row, including rows with null or
    duplicate ids, so empty input produces empty output.
    """
    content = make_valid_utf8(text_or_empty())
    digest = unhex(sha2(content, 256)).alias("digest")
    n_bytes = octet_length(text_or_empty()).cast(LONG).alias("n_bytes")
    doc_digests = materialize(docs.select("doc_id", n_bytes, digest), "token-counts")

    with Steps(docs.sparkSession, "token-counts") as steps:
        cache_misses = steps.save(
            doc_digests.select("digest")
            .distinct()
            .join(cache.read(), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            cache.add(
                _select_distinct_texts(
                    docs.select(digest, content.alias("text")), cache_misses
                )
            )
    return lookup(doc_digests, cache.read().distinct(), "digest").drop("digest")


def _select_distinct_texts(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row of `texts` per digest in `digests`, shuffling the texts once with map-side deduplication."""
    if fits_broadcast(digests):
        return texts.join(broadcast(digests), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    distinct_texts = texts.dropDuplicates(["digest"])
    return distinct_texts.join(digests.hint("shuffle_hash"), "digest")
