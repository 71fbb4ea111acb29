"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables, and reads its tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from wakeline.llm.decontamination import find_contamination
from wakeline.llm.hamming_search import find_nearest_codes, sign_code
from wakeline.llm.labels import is_held_out
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.mixing import assign_cyclic_weights, plan_mix
from wakeline.llm.near_duplicates import find_near_duplicates
from wakeline.llm.pseudonyms import pseudonymise
from wakeline.llm.quality import fit_quality, score_quality
from wakeline.llm.secrets import scan_secrets
from wakeline.llm.substrings import remove_repeated_passages
from wakeline.llm.toxicity import fit_toxicity, score_toxicity
from wakeline.llm.words import WHITESPACE

SOURCE_WEIGHTS = (1, 2, 3)

# Spark redacts config values whose key contains "secret". The default key is public, so use it for testing only.
PSEUDONYM_KEY_SETTING = "spark.wakeline.pseudonym.secret"
TRIAL_PSEUDONYM_KEY = "wakeline trial key"

# Notices whose occurrences are counted in the licence report.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate words per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_corpus_table(spark, folder)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability; scores of 0.5 or more are predicted toxic."""
    docs = read_corpus_table(spark, folder)
    return _to_predictions(
        score_toxicity(docs, fit_toxicity(docs, read_training_labels(spark, folder))),
        0.5,
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_corpus_table(spark, folder), shingle_words=2, percent=80
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per document the counts and span digest of high-confidence findings, all spans, and counts by verdict."""

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in ("assign", "access", "hex")],
        sha2(
            format_spans(F.filter("findings", lambda finding: finding["certain"])), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *[
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ],
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in every document, using the key from the session config."""
    return pseudonymise(
        read_corpus_table(spark, folder),
        spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlaps of ten or more words: word counts, matched items and positions."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(
        read_corpus_table(spark, folder), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "matches",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, by sign-bit Hamming distance, of each embedding whose id is divisible by 20."""
    codes = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter("vec_id % 20 = 0"), k=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good quality; scores of 0.3 or more are predicted good."""
    docs = read_corpus_table(spark, folder)
    return _to_predictions(
        score_quality(docs, fit_quality(docs, read_training_labels(spark, folder))), 0.3
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per document the words removed as 50-word duplicates of earlier documents, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, folder), window=50)
    normalised = trim(regexp_replace(coalesce("text", lit("")), f"{WHITESPACE}+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised, 256).alias("kept_sha256"),
        "removed",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per document the positions of ``COUNTED_NOTICES``, all licence labels, and a reuse restriction score."""
    notices = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COUNTED_NOTICES)
    )
    return scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        size(notices).cast("bigint").alias("n_base"),
        array_min(notices["word"]).alias("first_word"),
        array_max(notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(flatten(notices["labels"]))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )
