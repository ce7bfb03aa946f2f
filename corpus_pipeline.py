"""From raw documents to packed training sequences: language, quality rules, near-duplicates, packing.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last preserve their input columns, including any extra ones. Empty input produces empty output.

Run with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``. Rerun the same command to resume an interrupted run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, length, xxhash64

from tillmart.llm.language import filter_by_language, train_language_model
from tillmart.llm.line_rules import apply_quality_rules
from tillmart.llm.packing import pack_documents
from tillmart.llm.queries import read_table
from tillmart.llm.simhash import drop_near_duplicates
from tillmart.llm.vocabulary import Vocabulary
from tillmart.schema import Table
from tillmart.session import build_session
from tillmart.sources.csv_exports import list_files
from tillmart.sources.store import Store

# Store metadata key for the checksum that identifies the input files the stages were built from.
_INPUT_FILES = "input_files"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages present in the ``lang`` column.

    A document's own ``lang`` may be null. Texts that are null or contain no letters are dropped. Duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def enforce_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines, drop short, repetitive or boilerplate-heavy texts, and recompute ``n_chars``.

    Null and empty texts are dropped. Rows with a null source are treated as one source. Duplicate rows are either all
    kept or all dropped.
    """
    filtered_df = apply_quality_rules(docs, host="source")
    return (
        filtered_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each connected component of near-duplicates.

    Documents are linked when their SimHashes over 3-word shingles are within Hamming distance 2. Texts without words
    form one component, null IDs sort last, and duplicate rows are kept only once.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum, and its position in a 1024-token sequence.

    Every row is packed regardless of its ID. A null or empty text is encoded as just the end-of-text token.
    """
    return pack_documents(docs, Vocabulary.from_file(), capacity=1024)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", enforce_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result as Parquet for the next stage."""
    return run_and_publish(Store.scratch(spark), sf_dir)


def run_and_publish(store: Store, sf_dir: str) -> DataFrame:
    """Like `run`, but publish each result to ``store`` under its stage name, then remove its temporary files.

    An interrupted run resumes after its last completed stage. Raises ``ValueError`` if the paths, sizes or
    modification times of the input files have changed.
    """
    spark = store.spark
    docs = read_table(spark, sf_dir, "documents")
    files = list_files(spark, f"{sf_dir}/documents.parquet")
    checksum = files.agg(bit_xor(xxhash64(*files.columns))).first()[0]
    for name, stage in STAGES:
        with store.transaction() as txn:
            if txn.marks.setdefault(_INPUT_FILES, checksum) != checksum:
                raise ValueError(
                    f"{store.root} was made from other files than those now in {sf_dir}"
                )
            if name not in txn.folders:
                result = stage(spark, docs, sf_dir)
                txn.replace(Table.like(name, result), result)
        docs = txn.read(name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args(argv)
    store = Store(build_session("corpus-pipeline"), args.output)
    run_and_publish(store, args.corpus)
    snapshot = store.current()
    for name, _ in STAGES:
        print(name, snapshot.read(name).count(), *snapshot.folders[name], sep="\t")


if __name__ == "__main__":
    main()
