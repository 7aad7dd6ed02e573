"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last preserve the input columns, and
each output is written as Parquet before the next stage reads it. Handling of nulls, duplicate rows and
very long texts is documented on each operator. An empty input produces an empty output.

    spark-submit corpus_pipeline.py DATA_DIR TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import packing, passages, quality, queries, simhash, surrogates
from quotelake.llm.corpus import load, configure_session, rewrite_texts
from quotelake.llm.tokens import vocabulary_path
from quotelake.session import build_session
from quotelake.sources import files
from quotelake.sources.results import store_result
from quotelake.workspace import new_shared_path, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source."""
    configure_session(spark)
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near-duplicates."""
    configure_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep each long passage only in its first document, and drop documents left empty as a result."""
    configure_session(spark)
    is_emptied = (F.col("removed_words") > 0) & (F.col("text") == "")
    return rewrite_texts(
        docs, lambda df: passages.remove_repeated_passages(df).filter(~is_emptied)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values. No rows are dropped."""
    secret = queries.get_surrogate_secret(configure_session(spark))
    return rewrite_texts(docs, lambda df: surrogates.replace_personal_data(df, secret))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its ``ids``, to a position in a sequence.

    Null text is treated as empty. ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    configure_session(spark)
    vocab_path = vocabulary_path(queries.WORD_VOCABULARY)
    capacity = queries.SEQUENCE_TOKENS
    pieces = packing.split_into_pieces(
        docs, vocab_path, capacity, queries.END_OF_DOCUMENT_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage writes to a directory named after it, under ``target`` or, by default, the shared workspace.
    Rerunning with the same ``target`` resumes after the last completed stage.
    """
    docs = load(spark, data_dir, "documents")
    target = target or new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        if not files.exists(spark, f"{target}/{name}/_SUCCESS"):
            with scratch(spark):
                store_result(stage(spark, docs, data_dir), f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymize and pack documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.target)
