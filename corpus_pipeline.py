"""Build shuffled training shards from raw documents.

The stages are quality filtering, near-duplicate removal, benchmark decontamination, weighted source mixing
and sharding. Each stage is materialized as Parquet and read by the next.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.llm.decontamination import drop_contaminated
from cartage.llm.mixing import cyclic_weights, mix_sources
from cartage.llm.near_duplicates import drop_near_duplicates
from cartage.llm.quality import drop_low_quality, load_trusted_ids
from cartage.llm.sharding import interleave, write_shards
from cartage.llm.tables import read_corpus_table
from cartage.runtime import build_session, remove_scratch_folders, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled as high quality."""
    return drop_low_quality(docs, load_trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. A document appears once for each time it is sampled."""
    return (
        mix_sources(docs, cyclic_weights())
        .documents()
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` so that every shard preserves the overall mixture."""
    return interleave(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in other columns,
    long texts and extra columns pass through, except that ``shard`` and ``slot`` are overwritten. Empty input
    produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write a directory of Parquet files for each shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session(name="corpus-pipeline")
    try:
        write_shards(run(spark, args.data), args.output)
    finally:
        remove_scratch_folders(spark)


if __name__ == "__main__":
    main()
