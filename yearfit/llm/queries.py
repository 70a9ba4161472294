"""Queries that run each corpus operator with its production settings on a full table in ``data_dir``.

Results are compact reports with digests in place of texts and ids, so runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from yearfit.llm import pii_candidates, secret_scan
from yearfit.llm.byte_bpe import BytePairCodec, encode_and_decode
from yearfit.llm.class_lm import score_documents, train_class_model
from yearfit.llm.decontamination import find_leaks
from yearfit.llm.jaccard_join import jaccard_classes
from yearfit.llm.language import identify_language, train_language_model
from yearfit.llm.multi_index import embedding_classes
from yearfit.llm.pii import find_pii, train_pii_detector
from yearfit.llm.pii_examples import generate_training_examples
from yearfit.llm.spans import span_summary
from yearfit.llm.tables import is_in_fold, read_corpus_table, vocabulary_path
from yearfit.llm.token_files import checksum_token_files, write_token_files
from yearfit.llm.url_filter import (
    UrlRule,
    classify_urls,
    extract_page_text,
    generate_synthetic_urls,
    train_segmenter,
    train_url_classifier,
)
from yearfit.session import new_work_dir

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: rule matches by kind and as a digest, plus all detected spans."""
    pii_df = find_pii(
        read_corpus_table(spark, data_dir),
        train_pii_detector(generate_training_examples(spark)),
    )
    return pii_df.select("doc_id", *span_summary(col("pii"), pii_candidates.KINDS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(1, 5)
    model = train_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9), connected component and deduplication keep flag."""
    return embedding_classes(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain benchmark items, with each matched item and its position."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to binary token id files, then read back each document's location, length and checksum."""
    path = output or new_work_dir(spark, "token-files")
    tokenizer_path = vocabulary_path(WORD_BPE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT
    )
    return checksum_token_files(spark, path)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_classes(read_corpus_table(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with context trees trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(2, 4)
    return identify_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.bits_per_byte",
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.load(vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir))
    ids = col("tokens.ids")
    return encode_and_decode(read_corpus_table(spark, data_dir), codec).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        "tokens.decoded_sha256",
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets in each document: rule matches by kind and as a digest, plus all detected spans."""
    docs = read_corpus_table(spark, data_dir)
    secrets_df = secret_scan.find_secrets(
        docs,
        secret_scan.train_secret_model(secret_scan.generate_bootstrap_samples(docs)),
    )
    return secrets_df.select(
        "doc_id", *span_summary(col("secrets"), secret_scan.RULE_KINDS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using a word segmenter trained on page texts and labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled_urls = generate_synthetic_urls(spark)
    texts = pages.select(extract_page_text("html").alias("text"))
    classifier = train_url_classifier(
        labelled_urls, train_segmenter(texts.union(labelled_urls.select("url")))
    )
    return classify_urls(pages, classifier, URL_RULES).select("page_id", "judgement.*")
