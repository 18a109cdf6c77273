"""Turn raw documents into packed training sequences: python corpus_pipeline.py CORPUS OUTPUT

CORPUS is a directory with documents.parquet, labels.parquet and benchmark.parquet. Each stage takes the session, the
previous stage's output, and that directory. Every stage except the last preserves the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from mastmeter.llm import toxicity
from mastmeter.llm.decontamination import drop_contaminated
from mastmeter.llm.documents import limit_arrow_batch_size
from mastmeter.llm.jaccard_join import JaccardJoin
from mastmeter.llm.packing import pack_documents
from mastmeter.llm.plans import (
    EOD_TOKEN_ID,
    MAX_SEQUENCE_TOKENS,
    production_tokenizer,
    read_table,
)
from mastmeter.llm.substring_dedup import remove_duplicate_spans
from mastmeter.session import create_cluster_session
from mastmeter.sources.scratch import Steps, temporary_scratch


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the corpus's labelled documents and drop the documents it flags as toxic."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(ngram=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that appear in an earlier document, and recompute `n_chars` if present."""
    deduplicated = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    char_count = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", coalesce(char_count, "n_chars"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a training sequence."""
    return pack_documents(
        docs, production_tokenizer(spark), MAX_SEQUENCE_TOKENS, EOD_TOKEN_ID
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Steps(spark, "corpus") as steps, limit_arrow_batch_size(spark):
        for _, stage in cleaning_stages:
            docs = steps.save(stage(spark, docs, sf_dir))
        # Packing materializes the tokens, so its result stays valid after the intermediate documents are deleted.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", metavar="CORPUS")
    parser.add_argument(
        "output", metavar="OUTPUT", help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    with create_cluster_session("corpus_pipeline") as spark, temporary_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
