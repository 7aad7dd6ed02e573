"""Predefined queries that run each operator on a directory of tables. Each takes ``(spark, data_dir)``.

If an operator's output is as large as the corpus, the query returns checksums instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    bpe,
    embeddings,
    lengths,
    packing,
    passages,
    quality,
    sharding,
    simhash,
    surrogates,
)
from quotelake.llm.corpus import load
from quotelake.llm.tokens import vocabulary_path
from quotelake.workspace import new_shared_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT_ID = 4096, 1
NUM_SHARDS = 40

# The default secret is public, so its surrogates give no privacy protection. Set your own for real data.
SECRET_SETTING = "spark.quotelake.surrogateSecret"
PUBLIC_SECRET = "quotelake example"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of neighbors with cosine similarity of at least 0.9."""
    return embeddings.find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and list each document's passages of 50 or more words that appear in an earlier document."""
    deduplicated_df = passages.remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "text", "removed_words", "passages")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its cluster at a Hamming distance of up to three."""
    clusters = simhash.cluster_near_duplicates(load(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    return packing_manifest(load(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and retention at that context length."""
    return lengths.length_histogram(
        load(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards of nearly equal byte size and return a manifest of the written rows."""
    sharded_df = sharding.assign_shards(load(spark, data_dir, "documents"), NUM_SHARDS)
    output_dir = new_shared_path(spark, "shards")
    sharding.write_shards(sharded_df, output_dir)
    written_df = spark.read.schema(sharded_df.schema).parquet(output_dir)
    return written_df.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, outlier distance within its language and source, and ``kept`` flag."""
    assessments = quality.assess_quality(load(spark, data_dir, "documents"))
    leading_columns = ["doc_id", *quality.STATISTICS[:5], "base_failed", "kept"]
    return assessments.select(
        *leading_columns,
        *(name for name in assessments.columns if name not in leading_columns)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    round_trip_result = bpe.round_trip("text", vocabulary_path(BYTE_VOCABULARY))
    return (
        load(spark, data_dir, "documents")
        .select("doc_id", round_trip_result.alias("coded"))
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias(
                "ids_sha256"
            ),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its personal data replaced by surrogates, and the replacement count."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, get_surrogate_secret(spark))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each chunk's packed position, with a checksum in place of its token ids to avoid shuffling them."""
    vocabulary = vocabulary_path(WORD_VOCABULARY)
    chunks = packing.split_into_pieces(
        documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    return spark.conf.get(SECRET_SETTING, PUBLIC_SECRET)
