"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. It fits its
model on its input documents, so it can also run standalone. Every stage except the last preserves
the input schema, including extra columns, and empty input produces empty output in all stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import jobs
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.packing import pack_documents
from tillsight.llm.personal_data.scan import mask_personal_data
from tillsight.llm.personal_data.tagger import train_tagger
from tillsight.llm.personal_data.weak_labels import generate_weak_labels
from tillsight.llm.quality import drop_low_quality
from tillsight.llm.toxicity import drop_toxic
from tillsight.llm.vocabularies import tokenizer_path
from tillsight.runtime import materialize_parquet
from tillsight.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Null and empty texts have no features."""
    return drop_toxic(docs, jobs.train_severity_model(docs, sf_dir))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or classified as low quality."""
    return drop_low_quality(docs, jobs.fit_quality_model(docs, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents connected by at least 80% Jaccard similarity on five-word shingles.

    Keeps the row with the smallest id in each group. Exact duplicate rows also form a group.
    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) and recompute ``n_chars``, preserving all rows and null texts."""
    masked_df = mask_personal_data(docs, train_tagger(generate_weak_labels(docs)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the pieces into sequences that match the corpus's source mix.

    A null or empty text yields only the end-of-document token.
    """
    return pack_documents(
        docs, tokenizer_path(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
