"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, size

from yearfit.llm.batches import text_or_empty
from yearfit.llm.byte_bpe import BytePairCodec, encode_and_decode
from yearfit.llm.decontamination import drop_contaminated
from yearfit.llm.jaccard_join import drop_near_duplicates
from yearfit.llm.language import filter_identified, train_language_model
from yearfit.llm.pii import redact_pii, train_pii_detector
from yearfit.llm.pii_examples import generate_training_examples
from yearfit.llm.queries import BYTE_BPE_RANKS
from yearfit.llm.tables import read_corpus_table, vocabulary_path
from yearfit.session import checkpoint, scratch_space, write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the labelled languages. Texts with no letters are dropped.

    If no document has a language label, the model has no training data and all documents are kept.
    """
    model = train_language_model(docs)
    return filter_identified(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with null text are left unchanged."""
    redacted = redact_pii(docs, train_pii_detector(generate_training_examples(spark)))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and whether they decode back to its text. Null text yields no tokens."""
    encoded = encode_and_decode(
        docs, BytePairCodec.load(vocabulary_path(BYTE_BPE_RANKS))
    )
    return encoded.select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        (col("tokens.decoded_sha256") == sha2(text_or_empty("text"), 256)).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to shared storage between stages."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as output_path:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return write_table(final_stage(spark, docs, sf_dir), output_path)
