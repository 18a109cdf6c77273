"""Helpers for keying documents and joining operator results back to the source rows."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from mastmeter.llm.words import SLICE_BYTES
from mastmeter.schemas import LONG, columns
from mastmeter.session import session_settings

DOC_KEY_TYPE = columns(id=LONG, content=LONG)

_MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Build a composite key from the document id and a text hash, to distinguish rows with duplicate or null ids.

    Rows with a null id sort last.
    """
    sort_id = coalesce(col("doc_id").cast(LONG), lit(_MAX_DOC_ID))
    return (
        struct(sort_id.alias("id"), xxhash64("text").alias("content"))
        .cast(DOC_KEY_TYPE)
        .alias("key")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project documents to the columns (doc_id, key, text)."""
    return docs.select(col("doc_id").cast(LONG).alias("doc_id"), document_key(), "text")


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents with `results`, which must have at most one row per `key`.

    The document columns are nested in the `row` struct to avoid name collisions with the result columns.
    """
    return docs.select(document_key(), struct("*").alias("row")).join(
        results, "key", how
    )


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to `SLICE_BYTES` for actions run inside the context.

    Each task holds several copies of its batch outside the JVM heap, where Spark's memory manager can't track them.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )
