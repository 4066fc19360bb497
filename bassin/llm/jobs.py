"""Jobs that run each operator with production settings on a full table at `<data_dir>/<name>.parquet`.

The input tables are `documents` (doc_id, text), `labels` (doc_id, quality), `pages` (page_id, url, html)
and `embeddings` (vec_id, embedding). Jobs return checksums in place of large output columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from bassin.llm.byte_pairs import BytePairCodec
from bassin.llm.classifier import NeighbourVote
from bassin.llm.context_mixing import ContextMixer
from bassin.llm.line_dedup import without_duplicate_lines
from bassin.llm.main_text import with_main_text
from bassin.llm.near_duplicates import WordShingleSimilarity, near_duplicate_components
from bassin.llm.packing import split_into_pieces, pack
from bassin.llm.repetition import with_repetition_metrics
from bassin.llm.token_files import ShardFormat, TokenizedCorpus
from bassin.llm.tokenizing import (
    count_token_ids,
    resolve_tokenizer_path,
    with_token_ids,
)
from bassin.llm.unigram import UnigramModel
from bassin.llm.vector_index import VectorIndex
from bassin.sources.tables import table_location
from bassin.storage.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

# End-of-document token ids for packed sequences and token files, respectively.
SEQUENCE_END_ID, FILE_END_ID = 0, 2

# Minimum classifier score for a document to count as high quality.
QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table)).select(*columns or "*")


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` as a string. Null ids get no fold and are excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models, both trained on a 90% split."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    is_training = assign_fold(10) != 0
    mixer = ContextMixer.fit(docs.filter(is_training))
    unigram_model = UnigramModel.fit(docs, is_training)
    return unigram_model.score(docs, mixer=mixer).select(
        "doc_id",
        assign_fold(10).eqNullSafe(0).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's sequence id and offset."""
    chunks = build_document_chunks(read(spark, data_dir, "documents"), tokenizer_dir)
    return pack(chunks.drop("ids"))


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into chunks for packing, each with its token ids and their checksum."""
    tokenized = with_token_ids(
        docs.select("doc_id", "text"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_END_ID,
    )
    return split_into_pieces(tokenized.drop("text")).withColumn(
        "ids_crc32", crc32("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return with_main_text(
        read(spark, data_dir, "pages", "page_id", "url", "html")
    ).drop("html")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a five-word shingle similarity of at least 0.85, and flag one per cluster to keep."""
    return near_duplicate_components(
        read(spark, data_dir, "documents"), WordShingleSimilarity(threshold=0.85)
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for every document and flag whether it passes the filters."""
    return with_repetition_metrics(
        read(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on a 75% split of the labels."""
    scored = fit_quality_model(spark, data_dir).score(
        read(spark, data_dir, "documents", "doc_id", "text")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        assign_fold(4).eqNullSafe(2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> NeighbourVote:
    labels = (
        read(spark, data_dir, "labels")
        .filter(assign_fold(4) != 2)
        .select("doc_id", col("quality").alias("label"))
    )
    return NeighbourVote.fit(read(spark, data_dir, "documents"), labels)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to `location` or a scratch folder, then read them back and return an index."""
    corpus = TokenizedCorpus(spark, location or scratch_folder(spark, "tokens"))
    docs = read(spark, data_dir, "documents")
    corpus.write(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        FILE_END_ID,
        ShardFormat(id_bytes=2),
    )
    return corpus.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines in the corpus removed."""
    return without_duplicate_lines(read(spark, data_dir, "documents", "doc_id", "text"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of the token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS, tokenizer_dir))
    return codec.round_trip(
        read(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        count_token_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    language_model_scores,
    packed_sequences,
    page_texts,
    near_duplicate_groups,
    repetition_report,
    nearest_embeddings,
    quality_scores,
    token_file_index,
    deduplicated_lines,
    byte_pair_round_trip,
)
