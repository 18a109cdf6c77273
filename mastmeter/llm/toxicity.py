"""Score and filter documents for toxicity using a recurrent network trained on labelled documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from mastmeter.llm.documents import select_keyed_texts, text_or_empty
from mastmeter.llm.toxicity_model import ToxicityModel
from mastmeter.schemas import BINARY, DOUBLE, LONG, STRING, columns
from mastmeter.sources.scratch import Steps

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 12 << 20

TOXICITY_THRESHOLD = 0.5

_MODEL_SCHEMA = columns(
    name=STRING, dtype=STRING, shape=ArrayType(LONG), content=BINARY
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in `labels` (doc_id, toxic).

    Training uses a hash-based sample of all labelled documents, capped at `sample_rows` whole texts and `sample_bytes`
    bytes, with up to half of each limit per class. Null ids and labels are ignored, a document with conflicting labels
    is treated as toxic, and duplicate rows count once. If either class is missing, the model scores every text with the
    smoothed toxic class prior, which is 1/3 when there are no labels at all.
    """
    with Steps(docs.sparkSession, "toxicity") as steps:
        sample, prior = sample_training_data(
            docs, labels, steps, sample_rows, sample_bytes, seed
        )
        schema = to_arrow_schema(sample.schema)

        def fit(batches: Iterable[pa.RecordBatch]) -> ToxicityModel:
            table = pa.Table.from_batches(batches, schema).sort_by("lot")
            texts = table["text"].combine_chunks()
            is_toxic = table["is_toxic"].to_numpy().astype(bool)
            return ToxicityModel.fit(texts, is_toxic, prior, seed)

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                list(zip(*_model_to_rows(fit(batches)), strict=True)),
                schema=to_arrow_schema(_MODEL_SCHEMA),
            )

        # The sample is bounded, so training runs in a single task. The driver collects only the model, not the text.
        return (
            fit([])
            if sample.isEmpty()
            else _model_from_rows(
                sample.coalesce(1).mapInArrow(fit_partition, _MODEL_SCHEMA).collect()
            )
        )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    steps: Steps,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> tuple[DataFrame, float]:
    """Return the training sample (lot, is_toxic, text) and the smoothed toxic fraction of all labelled documents."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("is_toxic"))
        .dropna()
    )
    texts = select_keyed_texts(docs)
    doc_sizes = texts.select(
        "doc_id", "key", octet_length(text_or_empty()).alias("size")
    )
    labelled_docs = steps.save(doc_sizes.join(doc_labels, "doc_id").distinct())
    toxic_count, total_count = labelled_docs.agg(
        count_if("is_toxic"), count("*")
    ).first()
    sampled_keys = _sample_within_limits(
        labelled_docs.where("is_toxic"), sample_rows // 2, sample_bytes // 2, seed
    ).union(
        _sample_within_limits(
            labelled_docs.where("NOT is_toxic"),
            sample_rows // 2,
            sample_bytes // 2,
            seed,
        )
    )
    sampled_docs = texts.join(broadcast(sampled_keys), "key").dropDuplicates(["lot"])
    sample = steps.save(
        sampled_docs.select("lot", "is_toxic", make_valid_utf8("text").alias("text"))
    )
    return sample, (toxic_count + 1) / (total_count + 3)


def _sample_within_limits(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return (key, is_toxic, lot) for the documents with the lowest seeded hash (`lot`), within both limits."""
    hashed_docs = labelled_docs.where(col("size") <= max_bytes).withColumn(
        "lot", xxhash64(lit(seed), "key")
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("is_toxic").orderBy("lot"))
    candidates = (
        hashed_docs.orderBy("lot")
        .limit(max_rows)
        .withColumn("so_far", cumulative_bytes)
    )
    return candidates.where(col("so_far") <= max_bytes).select("key", "is_toxic", "lot")


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score a text from 0 to 1 over all its windows, without truncation. A null or empty text is one padded window."""

    @arrow_udf(DOUBLE)
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(make_valid_utf8(text))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for every row, based only on its text. Rows with null or duplicate ids are included."""
    return docs.select("doc_id", toxicity_score(model, col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below the threshold, preserving all columns."""
    return docs.where(toxicity_score(model, col("text")) < threshold)


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model to a new Parquet directory, with one row per array."""
    spark.createDataFrame(_model_to_rows(model), _MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    return _model_from_rows(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())


def _model_to_rows(model: ToxicityModel) -> list[tuple]:
    arrays = {"word_keys": model.words, "gram_keys": model.grams, **model.weights}
    return [
        (name, values.dtype.str, list(values.shape), values.tobytes())
        for name, values in arrays.items()
    ]


def _model_from_rows(rows: Iterable[tuple]) -> ToxicityModel:
    arrays = {
        name: np.frombuffer(content, dtype).reshape(shape)
        for name, dtype, shape, content in rows
    }
    return ToxicityModel(arrays.pop("word_keys"), arrays.pop("gram_keys"), arrays)
