"""Queries that run the corpus operators on the tables in a data directory, using default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm import (
    bpe,
    embedding_dedup,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    token_counts,
    vector_search,
)
from timepoint.llm.word_tokenizer import WordTokenizer
from timepoint.sources.tables import table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that fall in repeated 200-byte substrings, and hash the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return repeated_spans.remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of good quality from its text, its metadata and both combined."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.co_train(docs, read(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", "score", "kept", "text_score", "metadata_score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of same-label neighbours with cosine similarity of at least 0.93."""
    return embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, return the top 10 other vectors by quantised inner product."""
    vectors = vector_search.quantise(read(spark, data_dir, "embeddings"))
    return vector_search.search(
        vector_search.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into unpadded sequences of at most 2,048 tokens, with a checksum for each."""
    tokenizer = WordTokenizer(bpe.resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return packing.pack_sequences(read(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of their decoded bytes."""
    codec = bpe.BytePairCodec(bpe.resolve_tokenizer_path(BYTE_RANKS_FILE))
    return bpe.round_trip(read(spark, data_dir, "documents"), codec).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens on each line of each document."""
    codec = bpe.BytePairCodec(bpe.resolve_tokenizer_path(BYTE_RANKS_FILE))
    counts = token_counts.count_tokens(
        read(spark, data_dir, "documents"), codec, token_counts.line_sections()
    )
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("bigint"))
