"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from bassin.llm import jobs
from bassin.llm.batches import WORD_PATTERN
from bassin.llm.line_dedup import without_duplicate_lines
from bassin.llm.near_duplicates import drop_near_duplicates
from bassin.llm.packing import pack
from bassin.llm.repetition import with_repetition_metrics
from bassin.llm.steps import checkpoint_to_storage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short or repetitive."""
    return (
        with_repetition_metrics(_wrap_documents(docs))
        .filter("kept")
        .select("document.*")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose k-NN quality score is below the threshold. Keep all documents if there are no labels.

    The model is fitted on the original documents, which still include the negative examples that the rules dropped.
    """
    model = jobs.fit_quality_model(spark, sf_dir)
    if not len(model.labels):
        return docs
    return (
        model.score(_wrap_documents(docs))
        .filter(col("score") >= jobs.QUALITY_THRESHOLD)
        .select("document.*")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per near-duplicate group, recompute `n_chars`, and drop documents that lose all their words."""
    deduped_df = without_duplicate_lines(_wrap_documents(docs)).filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    updated_columns: dict[str, Column] = {
        "text": col("text"),
        "n_chars": length("text").cast("bigint"),
    }
    return deduped_df.select(
        *(
            updated_columns.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, each with its token `ids`, into 2,048-token sequences."""
    return pack(jobs.build_document_chunks(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a `document` struct, so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
