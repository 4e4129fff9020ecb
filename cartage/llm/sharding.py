"""Split a corpus into shuffled shards, stratified by source.

Rows are ranked in random order within each source. Sorting all rows by their fractional rank interleaves the sources
evenly, so any contiguous range, and therefore any shard, has the source distribution of the whole corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.draws import RandomColumns
from cartage.llm.columns import null_to_empty, int_div
from cartage.llm.rows import with_row_key, with_copy_index, unpack_rows, join_full_rows
from cartage.llm.tables import read_corpus_table
from cartage.operators.joins import lookup_join
from cartage.operators.ranking import with_row_number
from cartage.runtime import materialize

SHARDS = 24
ROWS_PER_FILE = 100_000


def interleave(
    docs_df: DataFrame, num_shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position within its shard), both zero-based and contiguous.

    Shard sizes differ by at most one row. With fewer rows than shards, some shards stay empty; empty input gives empty
    output. The order depends only on the seed and the row values. A null source is treated as a separate source; other
    null, empty or long values get no special handling. Each duplicate row gets its own independent random position.

    Only keys are ranked, in segments of bounded size, so a skewed source adds no cost. The text is shuffled
    once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = with_row_key(docs_df)
    keys_df = materialize(with_copy_index(keyed_df.select("row_key", "row.source")))
    num_rows = max(keys_df.count(), 1)
    position = F.col("position") - 1
    assignments_df = (
        _with_interleaved_position(keys_df, seed)
        .withColumn("shard", int_div(position * num_shards, num_rows))
        .withColumn(
            "slot",
            position - int_div(F.col("shard") * num_rows + num_shards - 1, num_shards),
        )
        .select("row_key", "copy", F.col("shard").cast("int"), "slot")
    )
    return unpack_rows(
        join_full_rows(assignments_df, keyed_df, keys_df), "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write interleaved rows to a new directory as Parquet, partitioned by shard.

    Each file holds ``rows_per_file`` consecutive slots in order, and file numbers increase with the slots, so any
    number of tasks can write to one shard. Range partitioning samples ``sharded_df``, so it should be materialized.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    sorted_df = sharded_df.repartitionByRange(
        "shard", int_div("slot", rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its stored size (text plus an 8-byte id) and a checksum."""
    text_bytes = null_to_empty("text").cast("binary")
    return interleave(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _with_interleaved_position(keys_df: DataFrame, seed: int) -> DataFrame:
    """Add a one-based global ``position``, ordered by each row's fractional rank within its source."""
    hashed_df = keys_df.withColumn("draw", F.xxhash64(F.lit(seed), "row_key", "copy"))
    ranked_df = with_row_number(
        hashed_df, ["source"], ["draw", "row_key", "copy"], "rank"
    )
    source_counts_df = materialize(keys_df.groupBy("source").count())
    # Offset each source by a random phase. Otherwise all single-row sources would end up in the middle shard.
    fractional_rank = (
        F.col("rank") - RandomColumns("source", seed).fraction("phase")
    ) / F.col("count")
    fractions_df = lookup_join(
        ranked_df,
        source_counts_df,
        ["source"],
        "inner",
        nulls_match=True,
        probe=keys_df,
    )
    fractions_df = materialize(
        fractions_df.select("row_key", "copy", fractional_rank.alias("fraction"))
    )
    return with_row_number(
        fractions_df, [], ["fraction", "row_key", "copy"], "position"
    )
