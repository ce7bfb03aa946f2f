"""Queries that run the operators with production settings on a folder's ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, stack

from tillmart.llm.bpe import compile_lexicon, with_round_trip
from tillmart.llm.language import train_language_model, with_language
from tillmart.llm.line_rules import with_quality_rules
from tillmart.llm.main_text import with_main_text
from tillmart.llm.packing import pack_documents
from tillmart.llm.ranking import train_quality_model, score_quality
from tillmart.llm.simhash import near_duplicate_groups
from tillmart.llm.token_files import read_token_files, write_token_files
from tillmart.llm.tokens import id_count
from tillmart.llm.url_rules import with_url_verdict
from tillmart.llm.vocabulary import Vocabulary
from tillmart.session import repartition_if_small
from tillmart.sources.scratch import new_scratch_folder

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``location``, repartitioning it if it is small."""
    return repartition_if_small(spark.read.parquet(f"{location}/{name}.parquet"))


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the minimum ``doc_id`` of its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    groups = near_duplicate_groups(
        read_table(spark, location, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    pages = with_main_text(read_table(spark, location, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def huffman_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write Huffman-coded token files, then read back each document's offset, token count and checksum."""
    folder = new_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, location, "documents"), folder, Vocabulary.from_file()
    )
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in `URL_RULES`. Unmatched pages are allowed."""
    values = (lit(value) for rule in URL_RULES for value in rule)
    rules = spark.range(1, numPartitions=1).select(stack(lit(len(URL_RULES)), *values))
    pages = spark.read.parquet(f"{location}/pages.parquet")
    verdicts = with_url_verdict(pages, rules.toDF("host", "path", "verdict"))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The rest are ``held_out`` for evaluation."""
    docs = read_table(spark, location, "documents")
    held_out = _in_fold(1, of=3)
    predictions = with_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality, training on three quarters of the labels. The rest are ``held_out``."""
    docs = read_table(spark, location, "documents")
    held_out = _in_fold(2, of=4)
    model = train_quality_model(
        docs, spark.read.parquet(f"{location}/labels.parquet").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    return pack_documents(
        read_table(spark, location, "documents"), Vocabulary.from_file(), capacity=1024
    ).drop("ids")


def quality_rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics, number of lines removed as per-source boilerplate, and ``kept`` flag."""
    return with_quality_rules(read_table(spark, location, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "depleted", "n_removed_lines"),
    )


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document with a lexicon compiled from the corpus, and hash both results."""
    docs = read_table(spark, location, "documents")
    vocabulary = Vocabulary.from_file()
    return with_round_trip(docs, compile_lexicon(docs, vocabulary)).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
