"""Per-stage and end-to-end tests for the corpus pipeline. The toxic phrase and the credential are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def write_input_tables(
    spark, folder, docs: list[dict], labels: list[dict], benchmark_items: list[dict]
) -> str:
    for name, schema, rows in [
        ("documents", DOCUMENT_SCHEMA, docs),
        ("labels", LABEL_SCHEMA, labels),
        ("benchmark", BENCHMARK_ITEM_SCHEMA, benchmark_items),
    ]:
        with_conflicting_columns(make_df(spark, schema, rows)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    texts = {
        doc_id: " ".join(random_words(doc_id, 120, vocabulary=300))
        for doc_id in range(200)
    }
    toxic_ids = set(range(0, 200, 5))
    question = " ".join(random_words(-1000, 15))
    texts |= {doc_id: f"{texts[doc_id]} you turnip" for doc_id in toxic_ids}
    texts |= {
        201: texts[1],
        202: f"{texts[2]} again",
        3: f"{texts[3]} {question}",
        4: f"{texts[4]} token=m4d3Up99",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    docs = [
        {"doc_id": doc_id, "text": text, "source": [None, "a", "b"][doc_id % 3]}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id in range(150)
    ]
    folder = write_input_tables(
        spark, tmp_path, docs, labels, [{"item_id": 1, "text": question}]
    )

    df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {201, 202}, {3}, set()]
    ):
        stage(spark, df, folder).write.parquet(f"{folder}/{name}")
        df, remaining_ids = (
            spark.read.parquet(f"{folder}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert (df.dtypes, set(collect_by_id(df))) == (input_df.dtypes, remaining_ids)
    changed_rows = [
        row for doc_id, row in collect_by_id(df).items() if row["text"] != texts[doc_id]
    ]
    assert [(row["text"][-9:], row["n_chars"]) for row in changed_rows] == [
        (" <SECRET>", len(changed_rows[0]["text"]))
    ]

    word_counts = Counter()
    for row in rows_of(corpus_pipeline.run_pipeline(spark, folder)):
        assert row["doc_id"] in remaining_ids
        word_counts[row["source"]] += len(row["text"].split(" "))
    assert [
        round(6 * word_counts[source] / word_counts.total(), 1)
        for source in ("a", "b", None)
    ] == [1, 2, 3]


def test_empty_input_tables_produce_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert (result_df.columns[:5], result_df.count()) == (list(DOCUMENT_SCHEMA), 0)
