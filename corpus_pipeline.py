"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets, and resample.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the other tables.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.mixing import assign_cyclic_weights, mix_sources
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.queries import SOURCE_WEIGHTS, read_corpus_table, read_training_labels
from wakeline.llm.secrets import redact_secrets
from wakeline.llm.toxicity import drop_toxic, fit_toxicity
from wakeline.runtime import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents more likely to be toxic than not."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied example values. No documents are dropped."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the cyclic weights 1, 2, 3, 1, ..., returning one row per document copy."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared work directory for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
