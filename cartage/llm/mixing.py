"""Mix sources according to target weights, using fixed-size blocks of words.

1. Shuffle each source's documents and pack them contiguously into blocks.
2. Derive each source's target word count, and hence its block quota, from the weights.
3. Sample the number of slots each source fills in each output shard. The counts are multinomial, conditioned on the
   per-source totals, so the mix meets its targets exactly and no source exceeds the epoch limit.
4. Map each source's slots to a pseudorandom permutation of its blocks, using a new permutation for each epoch.
5. Join slots to blocks on the block index.

These steps use only sizes and offsets. The texts are reread only to build the output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartage.llm.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    merge_spans,
    int_div,
    span,
    extract_words,
)
from cartage.llm.rows import (
    replicate_rows,
    with_row_key,
    with_copy_index,
    unpack_rows,
    join_full_rows,
)
from cartage.llm.tables import read_corpus_table
from cartage.operators.joins import lookup_join
from cartage.operators.sequences import ROW_BITS_PER_SEGMENT, Sequences
from cartage.runtime import materialize

WEIGHT_CYCLE = (5, 2, 1)
BLOCK_WORDS = 1024
BLOCKS_PER_SHARD = 4096

_SWAPS = 48
_WORD_WITH_SPACE_PATTERN = rf"{NON_WHITESPACE_PATTERN}\s*"
_DOCUMENT_KEY = ["row_key", "copy"]


@dataclass(frozen=True)
class Mix:
    """A sampled data mixture that maps document word spans to output shards and slots."""

    # One row per source: ``source``, ``source_no``, ``source_size``, ``weight`` and ``target``. Sizes are in words.
    sources: DataFrame
    # One row per document and sampled block: ``shard``, ``slot``, ``source_no``, ``epoch``, ``block``, the document's
    # ``offset`` within its source, and the word span from ``start`` to ``end``.
    spans: DataFrame
    _layout: DataFrame
    _rows: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and words ``taken`` (including repeats)."""
        sampled_counts = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        usage_df = self._layout.join(sampled_counts, _DOCUMENT_KEY, "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row as often as it was sampled. Partial samples yield a row per contiguous ``text`` span."""
        doc_spans = F.collect_list(span(F.col("start"), F.col("end")))
        runs = self.spans.groupBy(*_DOCUMENT_KEY, "size", "epoch").agg(
            doc_spans.alias("spans")
        )
        runs = runs.select(
            *_DOCUMENT_KEY, "size", merge_spans(F.col("spans")).alias("runs")
        )

        def extract_run_texts(words: Column) -> Column:
            return F.transform(
                "runs", lambda run: F.array_join(_slice_words(words, run), "")
            )

        is_full_document = F.col("runs")[0] == span(F.lit(0), F.col("size"))
        texts = F.when(is_full_document, F.array("row.text")).otherwise(
            let(extract_words("row.text", _WORD_WITH_SPACE_PATTERN), extract_run_texts)
        )
        sampled_docs = join_full_rows(runs, self._rows, self._layout).select(
            "row", F.explode(texts).alias("text")
        )
        return unpack_rows(
            sampled_docs.select(
                F.col("row").withField("text", F.col("text")).alias("row")
            )
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with the block's ``source`` and ``words``.

        Partial blocks occur only at the end of a source or where its target is reached.
        """
        placement = F.struct("shard", "slot", "offset", "start", "end")
        placements = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_list(placement).alias("places")
        )
        sampled_docs = join_full_rows(placements, self._rows, self._layout)

        def extract_fragments(words: Column) -> Column:
            return F.transform(
                "places",
                lambda entry: entry.withField("words", _slice_words(words, entry)),
            )

        fragments = sampled_docs.select(
            "row.source", F.inline(let(extract_words("row.text"), extract_fragments))
        )
        sorted_fragments = F.sort_array(F.collect_list(F.struct("offset", "words")))
        return fragments.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_fragments["words"]).alias("words")
        )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a column that looks up weights by source name. Unlisted sources are excluded from the mix."""
    weight = F.lit(0.0)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return weight


def cyclic_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.5,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mix:
    """Sample a mix of ``scale`` times the corpus word count, using each word at most ``max_epochs`` times.

    ``weight`` is an expression over a table with one row per ``source`` and its ``source_size``, such as
    ``named_weights(...)`` or ``sqrt("source_size")``. A source's shortfall is redistributed to the others by weight.
    Each source contributes its target, rounded to a whole word. Sampling depends only on the seed and the row values.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled; long texts
    span multiple blocks. Rows with null or duplicate ids, and each copy of a duplicate row, count as regular documents.
    Empty input produces an empty mix. Only the sources table is ever sorted in a single task.
    """
    if min(max_epochs, block_words, blocks_per_shard) < 1 or scale < 0:
        raise ValueError(
            "Epochs and the sizes of blocks and shards must be positive, and the scale not negative."
        )
    rows = with_row_key(docs)
    size = F.size(extract_words("row.text")).cast("bigint")
    doc_sizes = materialize(
        with_copy_index(
            rows.select("row_key", "row.doc_id", "row.source", size.alias("size"))
        )
    )
    sources = materialize(_allocate_word_targets(doc_sizes, weight, scale, max_epochs))
    layout = lookup_join(
        _with_word_offsets(doc_sizes, seed),
        sources,
        ["source"],
        "inner",
        nulls_match=True,
        probe=doc_sizes,
    )
    layout = materialize(layout)
    counts = materialize(_shard_counts(sources, block_words, blocks_per_shard, seed))
    slots = _assign_slots(counts, sources, block_words, seed)
    return Mix(sources, _map_slots_to_spans(layout, slots, block_words), layout, rows)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``, without sorting.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAPS)), index.cast("bigint"), swap_or_not
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix at 150% of the corpus size with cyclic weights 5, 2, 1."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights()
    ).usage()


def _allocate_word_targets(
    doc_sizes: DataFrame, weight: Column, scale: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, capped at each source's capacity (water-filling).

    Sources saturate in order of capacity per unit weight. Assuming the first k are saturated gives a level (words per
    unit weight) for the rest. That level is never too high and is exact for some k, so the maximum is correct.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    capacity = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    allocated_words = F.coalesce(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    remaining_weight = F.sum("weight").over(Window.orderBy(F.desc("source_no")))
    return (
        sources.withColumn("source_no", F.row_number().over(saturation_window))
        .withColumn(
            "level",
            F.try_divide(
                F.sum("source_size").over(global_window) * scale - allocated_words,
                remaining_weight,
            ),
        )
        .withColumn("level", F.coalesce(F.max("level").over(global_window), F.lit(0.0)))
        .withColumn(
            "target", F.least(capacity.cast("double"), F.col("level") * F.col("weight"))
        )
        .drop("level")
    )


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its shuffled source."""
    shuffled_docs = doc_sizes.withColumn(
        "draw", F.xxhash64(F.lit(seed), *_DOCUMENT_KEY)
    )
    running_sums = Sequences.cut_evenly(
        shuffled_docs, ["source"], ["draw", *_DOCUMENT_KEY]
    ).with_running_sums(offset=F.col("size"))
    return (
        running_sums.rows()
        .withColumn("offset", F.col("offset") - F.col("size"))
        .drop("draw")
    )


def _shard_counts(
    sources: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Count slots per shard and source by permuting global block indices and assigning each shard a contiguous range."""
    size = F.col("source_size")
    target = _rounded_target()
    quota = int_div(target, size) * _block_count(size, block_words) + _block_count(
        target % size, block_words
    )
    quotas = sources.where(size > 0).select("source_no", quota.alias("quota"))
    index_ranges = quotas.withColumns(
        {
            "first": F.sum("quota").over(Window.orderBy("source_no")) - F.col("quota"),
            "tickets": F.sum("quota").over(Window.partitionBy()),
        }
    )
    permuted_index = permute_index(
        F.col("first") + F.col("ticket"), F.col("tickets"), F.lit(seed)
    )
    assignments = replicate_rows(
        index_ranges, "quota", "ticket", spread=True
    ).withColumn("shard", int_div(permuted_index, blocks_per_shard))
    return assignments.groupBy("shard", "source_no").count()


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per slot with its assigned ``block`` and its source's remaining word budget (``room``)."""
    by_source = Sequences.cut_at(
        counts, ["source_no"], ["shard"], F.shiftright("shard", ROW_BITS_PER_SEGMENT)
    )
    cumulative_counts = by_source.with_running_sums(reached=F.col("count")).rows()
    slots = replicate_rows(
        lookup_join(cumulative_counts, sources, ["source_no"], "inner", probe=counts),
        "count",
        "turn",
        spread=True,
    )
    sample_index = F.col("reached") - F.col("count") + F.col("turn")
    size = F.col("source_size")
    epoch = F.col("epoch")
    step = F.col("step")
    n_blocks = _block_count(size, block_words)
    n_full_blocks = int_div(size, block_words)
    # Keep a source's trailing partial block last in every epoch, so all earlier blocks in the epoch are full.
    block = F.when(
        step < n_full_blocks, permute_index(step, n_full_blocks, F.col("key"))
    ).otherwise(step)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", step), "source_no", epoch, step
    )
    return (
        slots.withColumns(
            {"epoch": int_div(sample_index, n_blocks), "step": sample_index % n_blocks}
        )
        .withColumn("key", F.xxhash64(F.lit(seed), "source", epoch))
        .withColumns(
            {
                "block": block,
                "room": _rounded_target() - epoch * size - step * block_words,
            }
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            "epoch",
            "block",
            "room",
        )
    )


def _map_slots_to_spans(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    offset, size = F.col("offset"), F.col("size")
    block_indices = F.sequence(
        int_div(offset, block_words), int_div(offset + size - 1, block_words)
    )
    doc_blocks = layout.where(size > 0).select(
        *_DOCUMENT_KEY,
        "doc_id",
        "source_no",
        offset,
        size,
        F.explode(block_indices).alias("block"),
    )
    block_start = F.col("block") * block_words - offset
    bounds = {
        "start": F.greatest(block_start, F.lit(0)),
        "end": F.least(block_start + F.least("room", F.lit(block_words)), size),
    }
    # Force a sort-merge join: slots derive from a small counts table, so Spark would underestimate and broadcast them.
    spans = doc_blocks.join(slots.hint("merge"), ["source_no", "block"]).withColumns(
        bounds
    )
    return spans.where(F.col("start") < F.col("end")).drop("room")


def _rounded_target() -> Column:
    return F.round("target").cast("bigint")


def _block_count(n_words: Column, block_words: int) -> Column:
    return int_div(n_words + block_words - 1, block_words)


def _slice_words(words: Column, word_span: Column) -> Column:
    return F.slice(
        words,
        (word_span["start"] + 1).cast("int"),
        (word_span["end"] - word_span["start"]).cast("int"),
    )
