"""Predefined corpus queries. Each applies one operator to a full table with default settings."""

from pyspark.sql import DataFrame, SparkSession

from costloom.llm import (
    backoff_lm,
    byte_bpe,
    html_text,
    language,
    mixing,
    quality,
    simhash,
    substring_dedup,
)
from costloom.llm.corpus import SPACE_PATTERN, read_corpus, sanitize_text
from costloom.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the calibrated forest."""
    evaluated = quality.evaluate_quality(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return each document's word counts and a digest of its remaining words."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = f"trim(regexp_replace({sanitize_text()}, {SPACE_PATTERN}, ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id of its connected component (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "component_size",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 5, 2, 1."""
    doc_sizes = mixing.measure_documents(read_corpus(spark, sf_dir, "documents"))
    plan = mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    return mixing.with_copy_counts(doc_sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding out a third from training."""
    docs = read_corpus(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.filter(f"NOT {language.IS_HELD_OUT}"))
    return language.identify_language(docs, model).selectExpr(
        "doc_id", f"{language.IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to its host's scores in the link graph."""
    return classify_urls(read_corpus(spark, sf_dir, "pages"), URL_RULES)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    extracted = html_text.extract_main_text(read_corpus(spark, sf_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's leave-one-out trigram score and perplexity."""
    return backoff_lm.score_documents(read_corpus(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token IDs and decoded bytes, and final end offset."""
    return byte_bpe.round_trip(
        read_corpus(spark, sf_dir, "documents"), byte_bpe.ByteBpe.load()
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(stops, -1), 0)) AS last_offset",
    )
