"""Weighted mixing of data sources in fixed-length blocks of words, using only Spark SQL.

Each source's documents are concatenated in a seeded order and split into blocks. A source is sampled for every
output slot, which gives each shard multinomial counts. A per-source pseudorandom permutation maps the source's
n-th draw to a block index, which is used to join blocks to slots. Document text is not shuffled until the
output text is requested.

Sampling is conditioned on each source's total. Independent draws would miss a small source's target by the
square root of its block count, and could exceed the epoch limit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.documents import (
    WHITESPACE,
    document_key,
    deduplicate_by_key,
    materialize,
    text_or_empty,
    unique_column_name,
    word_count,
)
from fleetledger.llm.skew import with_offsets
from fleetledger.operators.joins import lookup_join
from fleetledger.session import shuffle_partitions

# Each source is packed in 2 ** _RUN_BITS parallel runs, and its draws are generated in batches. Neither affects the result.
_RUN_BITS = 12
_DRAWS_PER_BATCH = 4096
_SHUFFLE_ROUNDS = 64


def _div(dividend: Column, divisor: int | Column) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + divisor - 1, divisor)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 .. size - 1.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def measure(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_key``, ``source`` and ``size`` in words, deduplicated by id, source and text."""
    return materialize(
        docs.select(
            document_key("source").alias("doc_key"),
            "source",
            word_count().alias("size"),
        ).distinct()
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, allocating ``share`` times the total word count by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    ``weights`` has columns ``source`` and ``weight``. Weights for the same source are summed; a missing, null or
    negative weight counts as 0. Targets are computed in a single task, as individually weighted sources are few.
    """
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    # Water-filling: compute each source's level assuming all preceding sources are capped. The maximum is the true level.
    saturation_level = F.try_divide(cap, weight)
    global_window = Window.partitionBy()
    capped_words = (
        F.sum(cap).over(Window.orderBy(saturation_level.asc_nulls_last(), "source"))
        - cap
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(saturation_level.desc_nulls_first(), F.desc("source"))
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(share) - capped_words,
        uncapped_weight,
    )
    levels = sources.filter(F.col("source_size").isNotNull()).withColumn("level", level)
    target = F.least(
        cap.cast("double"),
        weight * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    return levels.select("source", "source_size", target.alias("target"))


def pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document span in a block.

    A span is ``n_words`` long and starts at word offset ``doc_start`` in its document and ``block_start`` in its block.
    """
    shuffled = sizes.filter(F.col("size") > 0).withColumn(
        "order", F.xxhash64(F.lit(seed), "doc_key")
    )
    runs = shuffled.withColumns(
        {"source_key": F.struct("source"), "run": F.shiftright("order", 64 - _RUN_BITS)}
    )
    doc_offsets = with_offsets(
        runs, "start", "source_key", "run", ["order", "doc_key"], F.col("size")
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_offset = F.col("block") * block_words
    span_start = F.greatest(start, block_offset)
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "source_key",
        "block",
        "doc_key",
        (span_start - start).alias("doc_start"),
        (span_start - block_offset).alias("block_start"),
        (F.least(end, block_offset + block_words) - span_start).alias("n_words"),
    )


def sample_sources(
    targets: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample a source for every ``slot`` of every ``shard``, and number each source's draws in slot order."""
    size, quota = F.col("source_size"), F.col("quota")
    n_draws = _div(quota, size) * _ceil_div(size, block_words) + _ceil_div(
        quota % size, block_words
    )
    sources = (
        targets.withColumn("quota", F.round("target").cast("long"))
        .filter(quota > 0)
        .withColumn("draws", n_draws)
    )
    batch_starts = F.sequence(
        F.col("end") - F.col("draws"), F.col("end") - 1, F.lit(_DRAWS_PER_BATCH)
    )
    batches = sources.select(
        F.struct("source").alias("source_key"),
        "source_size",
        "quota",
        F.sum("draws").over(Window.orderBy("source")).alias("end"),
        F.sum("draws").over(Window.partitionBy()).alias("slots"),
        "draws",
    ).withColumn("first", F.explode(batch_starts))
    # Give each source one global index (``ticket``) per block in its quota, then permute the indices to assign slots.
    draw_indices = batches.repartition(
        shuffle_partitions(targets.sparkSession), "first"
    ).withColumn(
        "ticket",
        F.explode(
            F.sequence("first", F.least(F.col("first") + _DRAWS_PER_BATCH, "end") - 1)
        ),
    )
    slot = permute_index(F.col("ticket"), F.col("slots"), F.lit(seed))
    slots = materialize(
        draw_indices.select("source_key", "source_size", "quota", slot.alias("slot"))
    )
    sharded = slots.withColumn("shard", _div(F.col("slot"), blocks_per_shard))
    return with_offsets(sharded, "draw", "source_key", "shard", ["slot"], F.lit(1))


def assign_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each draw an ``epoch``, a ``block``, and the number of words left in its source's quota (``room``).

    Each epoch uses a new permutation of the full blocks. The partial block, if any, comes last.
    """
    size = F.col("source_size")
    epoch_position = F.col("turn")
    epoch = F.col("epoch")
    n_blocks = _ceil_div(size, block_words)
    n_full_blocks = _div(size, block_words)
    with_epochs = draws.withColumns(
        {
            "epoch": _div(F.col("draw"), n_blocks).cast("int"),
            "turn": F.col("draw") % n_blocks,
        }
    )
    permuted_block = permute_index(
        epoch_position, n_full_blocks, F.xxhash64(F.lit(seed), "source_key", epoch)
    )
    return with_epochs.select(
        "shard",
        "slot",
        "source_key",
        "epoch",
        F.when(epoch_position < n_full_blocks, permuted_block)
        .otherwise(epoch_position)
        .alias("block"),
        (F.col("quota") - epoch * size - epoch_position * block_words).alias("room"),
    )


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan. ``layout`` has one row per document span in an output slot."""

    sizes: DataFrame
    targets: DataFrame
    layout: DataFrame

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        sampled_counts = self.layout.groupBy("doc_key").agg(
            F.sum("n_words").alias("taken")
        )
        targets = self.targets.select(
            F.struct("source").alias("source_key"), "source_size", "target"
        )
        docs = lookup_join(
            self.sizes.withColumn("source_key", F.struct("source")),
            targets,
            ["source_key"],
        )
        return docs.join(sampled_counts, "doc_key", "left").select(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return training blocks with ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``texts``.

        A block can be partial only at the end of its source's epoch or quota.
        """
        spans = self._with_texts(
            docs.select("doc_id", "source", "text"), self.layout, "piece"
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("piece.block_start", "doc_id", "text"))
        )
        blocks = spans.groupBy("piece.shard", "piece.slot", "source").agg(
            F.sum("piece.n_words").alias("n_words"), sorted_spans.alias("pieces")
        )
        return blocks.withColumns(
            {"doc_ids": F.col("pieces.doc_id"), "texts": F.col("pieces.text")}
        ).drop("pieces")

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of ``docs``, one per contiguous span sampled from a document in an epoch.

        The full text is returned unchanged unless the epoch samples only some of the document's blocks.
        """
        running_window = Window.partitionBy("doc_key", "epoch").orderBy("doc_start")
        skipped_words = (
            F.col("doc_start")
            + F.col("n_words")
            - F.sum("n_words").over(running_window)
        )
        contiguous_groups = self.layout.withColumn("skipped", skipped_words).groupBy(
            "doc_key", "epoch", "skipped"
        )
        spans = contiguous_groups.agg(
            F.min("doc_start").alias("doc_start"), F.sum("n_words").alias("n_words")
        )
        span_col = unique_column_name(docs, "span")
        return self._with_texts(docs, spans, span_col).drop(span_col)

    def _with_texts(
        self, docs: DataFrame, spans: DataFrame, span_col: str
    ) -> DataFrame:
        """Return one row of ``docs`` per span, with the span in ``span_col`` and ``text`` sliced to the span's words."""
        key_col, plan_col, words_col = (
            unique_column_name(docs, name) for name in ("doc_key", "plan", "words")
        )
        spans_by_doc = spans.groupBy("doc_key").agg(
            F.collect_list(F.struct(*spans.drop("doc_key").columns)).alias("spans")
        )
        plans = (
            spans_by_doc.join(self.sizes, "doc_key")
            .select("doc_key", F.struct("size", "spans"))
            .toDF(key_col, plan_col)
        )
        unique_docs = deduplicate_by_key(
            docs.withColumn(key_col, document_key("source")).join(plans, key_col),
            key_col,
        )

        def is_partial(span: Column) -> Column:
            return span["n_words"] < F.col(plan_col)["size"]

        def with_text(span: Column) -> Column:
            span_words = F.slice(
                words_col,
                span["doc_start"].cast("int") + 1,
                span["n_words"].cast("int"),
            )
            return span.withField(
                "text",
                F.when(is_partial(span), F.array_join(span_words, "")).otherwise(
                    F.col("text")
                ),
            )

        word_pattern = F.lit(f"[{WHITESPACE}]*[^{WHITESPACE}]+[{WHITESPACE}]*")
        words = F.when(
            F.exists(F.col(plan_col)["spans"], is_partial),
            F.regexp_extract_all(text_or_empty(), word_pattern, 0),
        )
        exploded = unique_docs.withColumn(words_col, words).withColumn(
            span_col, F.explode(F.transform(F.col(plan_col)["spans"], with_text))
        )
        return exploded.withColumn("text", F.col(span_col)["text"]).drop(
            key_col, plan_col, words_col
        )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 8192,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture from the output of ``measure``, meeting each source's target to the nearest word.

    No word is sampled more than ``max_epochs`` times, and a source is fully sampled before any of it repeats.
    The plan is deterministic given the documents and seed. Null is treated as a separate source, documents with no
    words are never sampled, and duplicate rows count as one document. A long document spans as many blocks as it
    needs, empty input gives an empty mixture, and columns other than id, source and text are ignored.
    """
    if min(max_epochs, block_words, blocks_per_shard) < 1 or share < 0:
        raise ValueError(
            "max_epochs, block_words and blocks_per_shard must be positive, and share not negative"
        )
    targets = materialize(compute_source_targets(sizes, weights, share, max_epochs))
    slots = materialize(
        assign_blocks(
            sample_sources(targets, block_words, blocks_per_shard, seed),
            block_words,
            seed,
        )
    )
    spans = slots.join(pack_blocks(sizes, block_words, seed), ["source_key", "block"])
    truncated_spans = spans.withColumn(
        "n_words", F.least("n_words", F.col("room") - F.col("block_start"))
    )
    layout = truncated_spans.filter(F.col("n_words") > 0).drop("source_key", "room")
    return Mixture(sizes, targets, layout)
