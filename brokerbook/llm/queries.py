"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.llm.corpus import text_or_empty
from brokerbook.llm.decontamination import find_leaks
from brokerbook.llm.exact_dedup import find_duplicates
from brokerbook.llm.jaccard_join import similarity_classes
from brokerbook.llm.language_id import identify_languages, train_language_model
from brokerbook.llm.packing import pack_pieces
from brokerbook.llm.repeated_spans import remove_repeated_spans
from brokerbook.llm.sharding import hash_prefix, write_shards
from brokerbook.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from brokerbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from brokerbook.llm.url_templates import ALLOW, BLOCK, Rule, filter_urls
from brokerbook.sources.workspace import output_folder

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using `URL_RULES`, falling back to path templates learned from the rule verdicts."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that share a passage with each document."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset for each piece of every tokenized document."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with a checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shards to a new directory and read the shard assignments back from the written files."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        output_folder(spark, output_dir, "shards"),
    )
    prefix = hash_prefix(F.col("shard_id")).alias("hash_prefix")
    return shards.select(
        "doc_id", F.octet_length(text_or_empty()).alias("n_bytes"), "shard_id", prefix
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated-span statistics for each document and a digest of its deduplicated text.

    `shares_passage` flags documents that share more than 50 consecutive words with another document, even if the
    passage is too short to remove.
    """
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        "shares_passage",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_toxicity(documents, toxicity_model(documents, data_dir))
    return scores.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out one third for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~_in_fold(1, of=3)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
