"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The rules follow Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011). The first pass labels
the clear cases from each block's length, link density and stop-word density. In the second, blocks that were too short
to classify inherit the label of their nearest classified neighbours. Each page stays in a single row, so there is no
shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartage.llm.columns import let, total, extract_words
from cartage.llm.html_blocks import BLOCKS_SCHEMA, parse_blocks
from cartage.llm.rows import pack_rows, unpack_rows
from cartage.llm.tables import read_corpus_table

# The most frequent function words of English, German, French and Spanish, in this order.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that "
    "the they this to was we with you "
    "als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von wir zu "
    "au avec ce dans de du elle en est et il la le les ne ou par pas pour que qui se sur un une "
    "al como con del el las lo los más no para por su una y".split()
)

_GOOD, _BAD, _UNSURE = "good", "bad", "unsure"


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds: bad above ``max_link_density``, good at or above ``long_chars`` and ``min_stop_density``."""

    long_chars: int = 200
    short_chars: int = 70
    min_stop_density: float = 0.1
    max_link_density: float = 0.5
    stop_words: Collection[str] = STOP_WORDS

    def classified(self, blocks: Column) -> Column:
        """Add a ``label`` to each block (first pass).

        If the markup identifies an article that contains the headline or at least a third of the candidate text, no
        block outside it is labelled good. If no prose block reaches ``long_chars``, the longest is treated as long.
        """

        def add_features(block: Column) -> Column:
            text = block["text"]
            in_article = block["in_article"]
            is_headline = in_article & (block["tag"] == "h1")
            is_link_heavy = (
                block["link_chars"] > self.max_link_density * F.length(text)
            ) & ~is_headline
            is_prose = (
                let(extract_words(F.lower(text), r"[^\p{Punct} ]+"), self._stop_density)
                >= self.min_stop_density
            )
            return block.withField("is_prose", is_prose).withField(
                "is_bad", is_link_heavy | ~in_article & text.contains("©")
            )

        def label_block(block: Column, stats: Column) -> Column:
            length = F.length(block["text"])
            in_article = block["in_article"]
            is_keyword_list = (
                ~block["is_prose"]
                & (length >= self.short_chars)
                & ~in_article
                & (block["tag"] != "p")
            )
            is_good = (
                block["is_prose"]
                & (length >= stats["long_chars"])
                & (in_article | ~stats["is_marked"])
            )
            label = (
                F.when(block["is_bad"] | is_keyword_list, _BAD)
                .when(is_good, _GOOD)
                .otherwise(_UNSURE)
            )
            return block.withField("label", label)

        def label_blocks(page_blocks: Column) -> Column:
            page_stats = let(
                F.filter(page_blocks, lambda block: ~block["is_bad"]), self._page_traits
            )
            return let(
                page_stats,
                lambda stats: F.transform(
                    page_blocks, lambda block: label_block(block, stats)
                ),
            )

        return let(F.transform(blocks, add_features), label_blocks)

    def _stop_density(self, words: Column) -> Column:
        stop_words = F.filter(words, lambda word: word.isin(sorted(self.stop_words)))
        return F.size(stop_words) / F.greatest(F.size(words), F.lit(1))

    def _page_traits(self, blocks: Column) -> Column:
        def get_lengths(subset: Column) -> Column:
            return F.transform(subset, lambda block: F.length(block["text"]))

        article = F.filter(blocks, lambda block: block["in_article"])
        has_article = F.array_contains(article["tag"], "h1") | (
            3 * total(get_lengths(article)) >= total(get_lengths(blocks))
        )
        max_length = F.array_max(
            get_lengths(F.filter(blocks, lambda block: block["is_prose"]))
        )
        return F.struct(
            has_article.alias("is_marked"),
            F.least(max_length, F.lit(self.long_chars)).alias("long_chars"),
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``: the article blocks of ``html``, in page order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Pages are never truncated, and
    malformed markup is parsed on a best-effort basis. A null or empty page, or one without an article, gives an empty
    string. Blocks that tie for longest are all labelled good. Each row is processed independently, so ids and duplicate
    rows need no special handling. Empty input gives empty output.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_SCHEMA))

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_blocks(html.as_py().decode(errors="replace"))
                for html in batch.fill_null(b"")
            ],
            arrow_type,
        )

    rows = pack_rows(
        pages,
        blocks=F.arrow_udf(parse_batch, BLOCKS_SCHEMA)(F.col("html").cast("binary")),
    )
    content_blocks = let(rules.classified(F.col("blocks")), _select_content_blocks)
    return unpack_rows(
        rows.withColumn("text", F.array_join(content_blocks["text"], "\n\n")), "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, without menus, ads, comments and other boilerplate."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _select_content_blocks(blocks: Column) -> Column:
    """Resolve unsure blocks from their neighbours and return the good blocks (second pass).

    Each segment between consecutive classified blocks is visited once, so this runs in linear time.
    """

    def filter_segment(prev_idx: Column, next_idx: Column) -> Column:
        def is_content(block: Column, offset: Column) -> Column:
            is_last = prev_idx + offset + 2 == next_idx
            inherits_good = _inherits_good(
                block, F.get(blocks, prev_idx), F.get(blocks, next_idx), is_last
            )
            return F.when(block["label"] == _UNSURE, inherits_good).otherwise(
                block["label"] == _GOOD
            )

        return F.filter(F.slice(blocks, prev_idx + 2, next_idx - prev_idx), is_content)

    def filter_segments(boundaries: Column) -> Column:
        return F.zip_with(
            F.array_prepend(boundaries, -1),
            F.array_append(boundaries, F.size(blocks)),
            filter_segment,
        )

    classified_indices = F.array_compact(
        F.transform(blocks, lambda block, idx: F.when(block["label"] != _UNSURE, idx))
    )
    return F.flatten(let(classified_indices, filter_segments))


def _inherits_good(
    block: Column, prev_block: Column, next_block: Column, is_last: Column
) -> Column:
    """Return whether an unsure block inherits the good label from its nearest classified neighbours.

    Both neighbours must be good, but one is enough if it shares the block's container or article, or if the block is
    the headline above it. Inside an article, the article boundary counts as a good neighbour. A subheading directly
    above a bad block is treated as that block's title and dropped.
    """

    def is_good(neighbour: Column) -> Column:
        return neighbour["label"].eqNullSafe(_GOOD)

    def inherits_from(neighbour: Column) -> Column:
        via_article = is_good(neighbour) | ~neighbour["in_article"].eqNullSafe(True)
        via_container = (
            is_good(neighbour)
            & (neighbour["container"] == block["container"])
            & ~neighbour["in_article"]
        )
        return F.when(block["in_article"], via_article).otherwise(via_container)

    is_headline = (
        (block["tag"] == "h1") & is_good(next_block) & ~next_block["in_article"]
    )
    is_boilerplate_heading = (
        block["tag"].rlike("h[2-6]")
        & is_last
        & next_block["label"].eqNullSafe(_BAD)
        & (next_block["in_article"] == block["in_article"])
    )
    return ~is_boilerplate_heading & (
        is_good(prev_block) & is_good(next_block)
        | inherits_from(prev_block)
        | inherits_from(next_block)
        | is_headline
    )
