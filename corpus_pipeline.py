"""Convert raw documents to token IDs: language identification, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including arbitrary extra columns. Every stage processes texts of any length
without truncation, accepts null IDs and returns an empty DataFrame for empty input.
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm import byte_bpe, language, mixing, simhash, substring_dedup
from costloom.llm.corpus import (
    files_digest,
    limit_arrow_batch_size,
    read_corpus,
    materialize_stage,
    load_or_compute,
)
from costloom.session import build_session
from costloom.sources.store import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, is empty, has no letters or has no language with probability above 0.5.

    The language model is trained on the input documents' labels. A null label does not exclude a document, and
    duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs.filter(f"NOT {language.IS_HELD_OUT}"))
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID in each SimHash group.

    Null and empty texts form a single group. Null IDs sort last, and ties are broken by a hash of the text.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 35 or more words, recompute n_chars and drop documents that lose all their words.

    Documents without duplicate spans, including those with null or empty text, are unchanged. Duplicate rows
    count as matches for each other, so spans are removed from every copy.
    """
    limit_arrow_batch_size(spark)
    deduplicated_df = substring_dedup.remove_duplicate_spans(
        docs.selectExpr("struct(*) AS original", "doc_id", "text")
    )
    doc_struct = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc_struct = doc_struct.withField(
            "n_chars", F.expr("if(n_removed > 0, length(text), original.n_chars)")
        )
    return (
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(doc_struct.alias("kept"))
        .select("kept.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, cycling through source weights 5, 2, 1 with the null source last.

    Each document appears zero to three times with its original ID; duplicate rows are sampled identically.
    Null and empty texts are sampled like any other and have a word count of zero.
    """
    doc_sizes_df = mixing.measure_documents(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(doc_sizes_df, mixing.assign_cyclic_weights(doc_sizes_df))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids` and `n_tokens`, overwriting any existing columns with those names.

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    limit_arrow_batch_size(spark)
    encoded_df = byte_bpe.encode(docs, byte_bpe.ByteBpe.load(), offsets=False)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Run all stages, commit each output to the table `<target>/<name>` and return the row counts.

    An interrupted run resumes after the last completed stage if the input documents are unchanged.
    """
    docs = read_corpus(spark, source, "documents")
    source_digest = files_digest(docs)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        docs = load_or_compute(
            Table(spark, f"{target}/{name}"),
            source_digest,
            partial(stage, spark, docs, source),
        )
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument(
        "target",
        help="the folder for each stage's result; name it again to resume a run",
    )
    args = parser.parse_args()
    print(
        json.dumps(
            run_resumable(build_session("corpus pipeline"), args.source, args.target)
        )
    )


if __name__ == "__main__":
    main()
