"""Label cleaning, sampling and the holdout split used to evaluate the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from wakeline.llm.frames import doc_id

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Flag the holdout fold (one fifth of all ids), whose labels must not be used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (``doc_id``, ``label``) row per id with a 0 or 1 in ``label_col``. Conflicts resolve to 1."""
    df = labels.select(doc_id(), col(label_col).cast("int").alias("label"))
    return (
        df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def seeded_sample(
    df: DataFrame, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows by a seeded hash of ``doc_id``, pre-filtering to keep the sort small."""
    id_hash = xxhash64(lit(seed), "doc_id")
    candidates = df.filter(
        id_hash / 2.0**64 + 0.5 <= (1.1 * sample_size + 100) / max(total_rows, 1)
    )
    return candidates.orderBy(id_hash, "doc_id").limit(sample_size)
