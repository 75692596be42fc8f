"""Jobs that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` for a subset of the
documents (``doc_id``, ``quality`` and ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). Tokenizer files are loaded from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.batches import text_or_empty
from tillsight.llm.credentials import STRONG_DETECTORS, find_credentials
from tillsight.llm.embedding_dedup import group_embeddings
from tillsight.llm.joins import broadcast_if_small
from tillsight.llm.language_model import fit_ngram_model, score_texts
from tillsight.llm.lsh_forest import Forest
from tillsight.llm.near_duplicates import group_near_duplicates
from tillsight.llm.packing import pack_documents
from tillsight.llm.personal_data.patterns import KINDS
from tillsight.llm.personal_data.scan import find_personal_data
from tillsight.llm.personal_data.tagger import train_tagger
from tillsight.llm.personal_data.weak_labels import generate_weak_labels
from tillsight.llm.piece_codec import decode_pieces, encode_pieces
from tillsight.llm.quality import assess_quality, fit_log_ratios
from tillsight.llm.spans import span_summary_columns
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.toxicity import SeverityModel, fit_severity, score_severity
from tillsight.llm.vocabularies import tokenizer_path
from tillsight.sources.tables import require_columns, table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 4096
FOLDS, HELD_OUT_FOLD = 7, 2


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count UTF-8 bytes and exact tokens per document, and flag any over a 4,096-token context."""
    path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.98, and mark one per group to keep."""
    return group_embeddings(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return all spans, and strong-match counts and digest."""
    summary_columns = span_summary_columns(
        F.col("spans"), [detector.kind for detector in STRONG_DETECTORS]
    )
    n_credentials = F.size("credentials").cast("long").alias("n_credentials")
    return find_credentials(_read_texts(spark, data_dir)).select(
        "doc_id", *summary_columns, n_credentials
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII; return all spans, and pattern-match counts and digest."""
    docs = _read_texts(spark, data_dir)
    detections = find_personal_data(docs, train_tagger(generate_weak_labels(docs)))
    return detections.select("doc_id", *span_summary_columns(F.col("spans"), KINDS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model of the corpus and a unigram baseline.

    A seventh of the documents are ``held_out`` from training, to show how unseen text scores.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    return score_texts(docs, fit_ngram_model(docs.filter(~F.col("held_out")))).drop(
        "text"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each chunk's position and checksum."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, and mark which one to keep."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), 3, Forest(threshold=0.85)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ``ids``, and check that decoding restores the text."""
    path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = _read_texts(spark, data_dir).withColumn(
        "digest", F.xxhash64(text_or_empty())
    )
    return decode_pieces(encode_pieces(docs, path), path).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("text") == F.col("digest")).alias("round_trip"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition metrics, score and filter decision."""
    docs = _read_texts(spark, data_dir)
    return assess_quality(docs, fit_quality_model(docs, data_dir)).drop("text")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxicity flag."""
    docs = _read_texts(spark, data_dir)
    return score_severity(docs, train_severity_model(docs, data_dir)).drop("text")


def fit_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit log ratios between the documents whose ``quality`` label is 1 and all of ``docs``."""
    labels = _read_table(docs.sparkSession, data_dir, "labels", "doc_id", "quality")
    high_quality_ids = broadcast_if_small(
        labels.filter(F.col("quality") == 1).select("doc_id")
    )
    return fit_log_ratios(docs.join(high_quality_ids, "doc_id", "left_semi"), docs)


def train_severity_model(docs: DataFrame, data_dir: str) -> SeverityModel:
    """Train an ordinal model on the ``toxic`` labels of ``docs``, which may be binary or graded."""
    labels = _read_table(docs.sparkSession, data_dir, "labels", "doc_id", "toxic")
    return fit_severity(docs, labels.withColumnRenamed("toxic", "grade"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents", "doc_id", "text")


def _read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, columns, name)
    return df.select(*columns)
