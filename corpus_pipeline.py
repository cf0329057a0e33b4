"""From raw documents to training sequences: filter, deduplicate, cut repeated passages and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All but the last preserve the columns of ``docs``. Each operator documents
how it handles nulls, empty texts and duplicate rows; all stages accept an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm import language, near_duplicates, packing, quality, repeated_spans
from timepoint.llm.bpe import resolve_tokenizer_path
from timepoint.llm.queries import WORD_TOKENIZER_FILE, read
from timepoint.llm.spread import checkpoint_step
from timepoint.llm.word_tokenizer import WordTokenizer
from timepoint.session import get_session
from timepoint.workspace import release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rated low quality by a classifier co-trained on the ``labels`` table."""
    return quality.filter_by_quality(
        docs, quality.co_train(docs, read(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to a corpus language."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining repeated passages, drop documents emptied as a result, and recompute ``n_chars``."""
    stripped_df = repeated_spans.strip_repeated_text(docs)
    return (
        stripped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else stripped_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split them into sequences whose lengths are powers of two."""
    return packing.pack_sequences(
        docs, WordTokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``documents``, checkpointing each stage as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
        release_materialized(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new Parquet folder for the sequences, with a folder per length"
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    packing.write_length_buckets(run(get_session(args.master), args.data), args.output)


if __name__ == "__main__":
    main()
