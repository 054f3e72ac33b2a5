"""Pipeline tests on a synthetic corpus with documents for each stage to remove. The toxic term is a nonsense word."""

import corpus_pipeline
from tests.building import create_dataframe, settings
from tests.comparing import assert_rows, track_shuffle_bytes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def write_tables(spark, data_dir, documents, labels, benchmark):
    create_documents_df(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_dataframe(spark, "item_id long, text string", benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    clean_docs = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(80)]
    toxic_docs = [
        (doc_id, generate_text(doc_id, 50) + " zorblax " + generate_text(-doc_id, 5))
        for doc_id in range(100, 115)
    ]
    injected_docs = [
        (200, generate_text(1, 100).replace(" ", "")),
        (201, replace_random_words(generate_text(2, 100), 0, 1)),
        (202, generate_text(800, 60)),
    ]
    labels = [
        *((doc_id, 0) for doc_id in range(70)),
        *((doc_id, 1) for doc_id in range(100, 112)),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_docs + toxic_docs + injected_docs + EDGE_CASE_DOCUMENTS,
        labels,
        [(1, generate_text(800, 30))],
    )

    packed_df = corpus_pipeline.run(spark, data_dir)

    retained_edge_case_ids = [9003, 9004, 9005, 9006, 9007, 9008, 9008, None, -(2**63)]
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in (*range(80), *retained_edge_case_ids)],
    )


def test_exact_dedup_does_not_shuffle_duplicate_texts(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 10, 20_000)) for doc_id in range(100)]
    documents_df = spark.read.parquet(
        f"{write_tables(spark, tmp_path, rows, [], [])}/documents.parquet"
    )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), track_shuffle_bytes(spark) as shuffle_bytes:
        deduplicated_df = corpus_pipeline.remove_exact_duplicates(
            spark, documents_df, str(tmp_path)
        )
        assert_rows(deduplicated_df.select("doc_id", "text"), rows[:10])

    assert sum(shuffle_bytes) < 0.2 * sum(len(text) for _, text in rows)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
