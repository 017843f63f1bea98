"""Mix sources to target weights, interleaving them evenly across the training stream.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. The training stream is a sequence of slots. Each slot is
assigned a source by mapping its van der Corput point through the cumulative source proportions,
and a source's n-th slot gets its n-th shuffled block. Every window of the stream therefore closely
matches the target proportions, which random interleaving achieves only on average.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    struct,
    xxhash64,
)

from parcelflow.llm.rows import (
    WORD_PATTERN,
    deduplicate_documents,
    document_key,
    join_by_id,
    text_or_empty,
    unique_column_name,
)
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.ordered import OrderedGroups, row_number, running_sum
from parcelflow.operators.staging import StagedTable, stage


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing documents.

    `sizes` holds each document's `doc_id`, `source` and `size` in words. `sources` holds each
    `source` with its `source_size`, `target` and number of `blocks`. `pieces` holds the stream's
    segments, whose order is given by `slot` and then `place`. Each segment covers `n_words` of
    `doc_id`, starting at `first_word`, in a given `epoch`. In `sizes` and `pieces`, `variant`
    distinguishes documents that share an id.
    """

    docs: DataFrame
    id_column: str
    variant_column: str
    sizes: StagedTable
    sources: Lookup
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per document."""
        key = document_key("doc_id", "variant")
        words_used = self.pieces.groupBy(key.alias("taken_key")).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.sources.join(self.sizes, ["source"])
            .join(words_used, key == col("taken_key"), "left")
            .withColumn("taken", coalesce("taken", lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents in stream order, one row per document and epoch.

        A document truncated by its source's target is included if at least half of it is sampled.
        """
        doc_epochs = (
            self.pieces.groupBy(
                document_key("doc_id", "variant").alias("key"), "epoch", "size"
            )
            .agg(
                F.sum("n_words").alias("taken"),
                F.min(struct("slot", "place")).alias("turn"),
            )
            .where("2 * taken >= size")
            .select("key", "turn")
        )
        order_column = unique_column_name(self.docs, "turn")
        key = document_key(self.id_column, self.variant_column)
        mixed = join_by_id(
            self.docs, Lookup.of(doc_epochs), key, "inner", attach_as=order_column
        )
        return mixed.orderBy(order_column).drop(order_column, self.variant_column)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that is `share` times as large as the corpus.

    `weights` is a DataFrame of `source` and `weight`, or a sequence assigned round-robin to the
    sources sorted by name, nulls last. Each source is capped at `max_epochs` epochs, and any
    shortfall is redistributed among the others by weight. Each source meets its target to the
    nearest word, and the mix is deterministic for a given seed, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight and null or
    blank texts contribute nothing. Long texts span multiple blocks. Rows are deduplicated on id,
    text and source; all remaining rows are eligible, even with a null or duplicate id. Empty input
    produces an empty mix, and other columns are passed through.
    """
    variant_column = unique_column_name(docs, "variant")
    docs = deduplicate_documents(
        docs, id_column, variant_column, text_column, source_column
    )
    sizes = stage(
        docs.select(
            col(id_column).alias("doc_id"),
            col(variant_column).alias("variant"),
            col(source_column).alias("source"),
            regexp_count(text_or_empty(text_column), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        ),
        words=F.sum("size"),
    )
    source_sizes = sizes.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    word_budget = share * (sizes.figures["words"] or 0)
    sources = Lookup.of(
        _with_targets(_with_weights(source_sizes, weights), word_budget, max_epochs)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}")),
        blocks=F.sum("blocks"),
    )
    slots = _assign_block_slots(sources, seed).withColumnsRenamed(
        {"source": "owner", "block": "owned"}
    )
    segments = _split_into_segments(sizes, sources, block_words, seed).join(
        slots, expr("source <=> owner AND block = owned")
    )
    return MixPlan(
        docs,
        id_column,
        variant_column,
        sizes,
        sources,
        segments.drop("owner", "owned", "block"),
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the bits of `index` to get its van der Corput point, scaled by 2**bits."""
    reversed_bits = (
        shiftleft(getbit(index, lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )
    return sum(reversed_bits, lit(0).cast("long"))


def _with_weights(
    source_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weight_lookup = Lookup.of(
            weights.groupBy("source").agg(F.max("weight").alias("weight"))
        )
        weighted = weight_lookup.join_unskewed(source_sizes, ["source"], "left")
    else:
        ranked = OrderedGroups.of(source_sizes, [], [asc_nulls_last("source")]).scan(
            turn=row_number()
        )
        weight_array = lit([float(weight) for weight in weights])
        weighted = ranked.rows.withColumn(
            "weight", weight_array[(col("turn") - 1) % len(weights)]
        )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    return weighted.select("source", "source_size", weight.alias("weight"))


def _with_targets(
    weighted: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: weight times a common level, up to its capacity.

    Sources saturate in order of capacity / weight. Assuming that the first k are saturated
    underestimates the level unless k is correct, so the true level is the maximum over all k.
    """
    capacity = col("source_size") * max_epochs
    active = stage(weighted.where("weight > 0"), limits=F.sum(capacity))
    by_saturation_desc = OrderedGroups.of(
        active.rows, [], [-capacity / col("weight"), "source"]
    )
    candidates = by_saturation_desc.scan(
        open_limits=running_sum(capacity), open_weight=running_sum("weight")
    )
    saturated_words = lit(active.figures["limits"]) - col("open_limits")
    (level,) = candidates.rows.agg(
        F.max((word_budget - saturated_words) / col("open_weight"))
    ).first()
    return weighted.withColumn(
        "target", least(col("weight") * (level or 0.0), capacity)
    )


def _build_source_schedule(sources: Lookup) -> DataFrame:
    """Assign a `source` to each `slot`. Slot numbers are increasing but not contiguous.

    The first 2**bits points are a permutation of range(2**bits). Points beyond the last block are
    skipped, so every source gets exactly as many slots as it has blocks.
    """
    total_blocks = sources.staged.figures["blocks"] or 0
    bits = total_blocks.bit_length()
    bin_size = max(1, total_blocks // (8 * sources.staged.row_count or 1))
    cumulative = OrderedGroups.of(
        sources.table.where("blocks > 0").select("source", "blocks"), [], ["source"]
    ).scan(end=running_sum("blocks"))
    bins = expr(f"sequence((end - blocks) div {bin_size}, (end - 1) div {bin_size})")
    intervals = Lookup.of(cumulative.rows.withColumn("cell", explode(bins)))
    points = (
        sources.table.sparkSession.range(2**bits)
        .select(col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point"))
        .withColumn("cell", expr(f"point div {bin_size}"))
    )
    in_interval = expr("point >= end - blocks AND point < end")
    return intervals.join_unskewed(points, ["cell"], "inner", in_interval).select(
        "source", "slot"
    )


def _assign_block_slots(sources: Lookup, seed: int) -> DataFrame:
    """Return the `slot` assigned to each `source` and `block`, shuffling blocks within a source."""
    schedule = OrderedGroups.by_ranges(
        _build_source_schedule(sources), ["source"], ["slot"]
    )
    slots = stage(schedule.scan(rank=running_sum(lit(1))).rows).rows
    blocks = slots.select(
        col("source").alias("owner"), (col("rank") - 1).alias("block")
    )
    shuffled = OrderedGroups.by_ranges(
        blocks, ["owner"], [xxhash64(lit(seed), "owner", "block"), "block"]
    ).scan(turn=running_sum(lit(1)))
    assignments = slots.join(shuffled.rows, expr("source <=> owner AND rank = turn"))
    return assignments.select("source", "block", "slot")


def _split_into_segments(
    sizes: StagedTable, sources: Lookup, block_words: int, seed: int
) -> DataFrame:
    """Split each epoch's documents at block boundaries, truncating at the source's quota."""
    with_quotas = sources.select("source", "source_size", "quota").join(
        sizes.where(col("size") > 0), ["source"]
    )
    doc_keys = ["doc_id", "variant"]
    shuffled = OrderedGroups.by_ranges(
        with_quotas, ["source"], [xxhash64(lit(seed), *doc_keys), *doc_keys]
    ).scan(words_so_far=running_sum("size"))
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_end = least("end", block_start + block_words)
    return (
        shuffled.rows.withColumn("offset", expr("words_so_far - size"))
        .where("offset < quota")
        .withColumn(
            "epoch", explode(expr("sequence(0, (quota - 1 - offset) div source_size)"))
        )
        .withColumn("start", expr("epoch * source_size + offset"))
        .withColumn("end", expr("least(start + size, quota)"))
        .withColumn("block", explode(blocks))
        .select(
            "source",
            "block",
            *doc_keys,
            "size",
            "epoch",
            (segment_start - col("start")).alias("first_word"),
            (segment_end - segment_start).alias("n_words"),
            (segment_start - block_start).alias("place"),
        )
    )
