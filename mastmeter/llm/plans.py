"""Query plans that run the corpus operators with production settings on a directory with one NAME.parquet per table.

Where a result can be expressed in SQL, the equivalent DuckDB query follows the plan and expects a view for each table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from mastmeter.llm import toxicity
from mastmeter.llm.decontamination import find_contamination
from mastmeter.llm.documents import text_or_empty
from mastmeter.llm.html_extraction import extract_text
from mastmeter.llm.jaccard_join import JaccardJoin
from mastmeter.llm.packing import pack_documents
from mastmeter.llm.sharding import assign_shards, stored_size
from mastmeter.llm.spans import total_span_length
from mastmeter.llm.substring_dedup import find_duplicate_spans
from mastmeter.llm.token_counts import TokenCountCache, count_tokens
from mastmeter.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from mastmeter.schemas import BINARY, INT, LONG, STRING
from mastmeter.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
MAX_SEQUENCE_TOKENS = 1024
EOD_TOKEN_ID = 2
NUM_SHARDS = 16

# Spark config key for the path of a persistent token count cache. If unset, each run starts with an empty cache.
TOKEN_CACHE_CONF_KEY = "spark.mastmeter.tokenCache"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def production_tokenizer(spark: SparkSession) -> Tokenizer:
    return Tokenizer.read(spark, resolve_tokenizer_path(VOCABULARY_FILE))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(ngram=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlapping AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlapping JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to 16 shards of roughly equal size in bytes."""
    checksum = crc32(text_or_empty().cast(BINARY)).alias("text_crc32")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id", stored_size().alias("size"), checksum
    )
    return assign_shards(manifest, NUM_SHARDS, col("size")).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast(INT).alias("grown_shard"),
    )


SHARD_SLOTS_SQL = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and markup."""
    pages = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", length("text").cast(LONG))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into as few 1,024-token sequences as possible."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs,
        production_tokenizer(spark),
        MAX_SEQUENCE_TOKENS,
        EOD_TOKEN_ID,
        keep_ids=False,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's exact word n-gram overlap with the benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast(LONG).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WINDOWS_SQL = """
unnest([{i: i, phrase: array_to_string(words[i : i + n - 1], ' ')} FOR i IN range(1, len(words) - n + 2)])
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark WHERE n > 0
),
wanted AS (SELECT item_id, {_WINDOWS_SQL} AS w FROM items),
offered AS (SELECT doc_id, n, {_WINDOWS_SQL} AS o FROM texts, (SELECT DISTINCT n FROM items)),
hits AS (SELECT doc_id, item_id, unnest(range(o.i, o.i + n)) AS word FROM offered JOIN wanted ON o.phrase = w.phrase)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the maximum sequence length."""
    cache_path = spark.conf.get(TOKEN_CACHE_CONF_KEY, None) or new_scratch_path(
        spark, "token-cache"
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenCountCache(spark, cache_path, production_tokenizer(spark)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > MAX_SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing passages of 50 bytes or more that occur in an earlier document."""
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast(LONG).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast(STRING).cast(BINARY)) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast(INT)
    scores = toxicity.score_documents(docs, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
