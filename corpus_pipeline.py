"""Filter, deduplicate and pack raw documents into training sequences.

Usage: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`. DATA_DIR contains the `documents`, toxicity `labels` and
`benchmark` tables. Each stage's full output is materialized as Parquet and read back as the next stage's input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from brokerbook.llm.decontamination import drop_contaminated
from brokerbook.llm.exact_dedup import drop_duplicates
from brokerbook.llm.jaccard_join import drop_near_duplicates
from brokerbook.llm.queries import packing_manifest, read_table, toxicity_model
from brokerbook.llm.toxicity import drop_toxic
from brokerbook.session import build_session
from brokerbook.sources.workspace import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packing manifest for the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = scratch_folder(spark).path
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
