"""Mixing sources to target weights, in blocks of a fixed number of tokens. A token is a word.

Each source's documents are laid end to end and cut into numbered blocks. Every output shard draws
how many of its slots each source fills. A source's slots, counted across the shards, go through a
pseudorandom permutation of its blocks, a new one in each epoch, and are joined to them by number.
Only sizes are shuffled until ``mixed_blocks`` or ``mixed_documents`` fetch the words.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.distributed.ranking import add_row_numbers
from tillbook.functions.expressions import named_exprs
from tillbook.llm.documents import (
    WHITESPACE_CHARS,
    DOCUMENT_KEY,
    lookup_documents,
    key_columns,
    let,
    text_or_empty,
    split_words,
)
from tillbook.llm.shard_draws import permute, sample_shard_counts
from tillbook.llm.workers import prepare_workers, get_shuffle_partitions
from tillbook.workspace import materialize

BLOCK_TOKENS = 2048
BLOCKS_PER_SHARD = 4096
# One draw covers about this many sources. More are split into panels, each drawn for by itself.
SOURCES_PER_PANEL = 4096
SHARDS_PER_REQUEST = 64


class Mixture(NamedTuple):
    """Which words a mix takes, and where it puts them.

    ``documents`` has for every input row ``doc_id, variant, source, size, source_size``, its
    source's ``target``, and the words ``taken`` of it, repeats counted. ``spans`` has a row for
    each stretch of a document in a block: ``shard, slot, epoch``, the document's ``doc_id, variant,
    source`` and ``position`` in its source, and ``first_word`` (from 0) and ``words``.
    """

    documents: DataFrame
    spans: DataFrame


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> Mixture:
    """Plan a mix of ``scale`` times the corpus's words, shared out by ``weights(source, weight)``.

    No source or document is taken more than ``max_epochs`` times; what a source cannot give is
    shared among the others by weight. Each source gives its target, rounded to a whole word. Only a
    source's last block of an epoch can be short. The result depends on the rows and ``seed`` only.

    A null source is a source like any other, and one without a positive weight gives nothing. Null
    and blank texts have size 0 and are never taken. Repeated rows are separate documents. Other
    columns are ignored, and an empty table gives an empty mix.
    """
    prepare_workers(docs.sparkSession)
    size = F.size(split_words(text_or_empty())).cast("long")
    sizes = materialize(docs.select(*key_columns(), "source", size.alias("size")))
    targets = _compute_source_targets(sizes, weights, scale, max_epochs)
    shuffled = [F.xxhash64(F.lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY]
    laid_out = materialize(
        add_row_numbers(sizes, shuffled, ["source"], accumulate="size")
    )
    slots = _assign_blocks_to_slots(targets, seed, block_tokens, blocks_per_shard)
    spans = materialize(_compute_block_spans(laid_out, slots, block_tokens))

    taken = spans.groupBy("source", "position").agg(F.sum("words").alias("taken"))
    documents = join_null_safe(
        join_null_safe(laid_out, taken, ["source", "position"], "left"),
        targets,
        ["source"],
    )
    columns = [
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        *named_exprs(taken="coalesce(taken, 0)"),
    ]
    return Mixture(documents.select(*columns), spans)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Weigh the sources by ``pattern``, over and over, in code point order with null last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    turn = ((F.col("position") - 1) % len(pattern)).cast("int")
    return sources.select("source", F.lit(list(pattern))[turn].alias("weight"))


def build_training_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The training blocks: ``shard, slot, source`` and the array of ``tokens``."""
    stretch = F.struct("shard", "slot", "position", "first_word", "words")
    wanted = mixture.spans.groupBy(_span_key()).agg(
        F.collect_list(stretch).alias("spans")
    )
    rows, request = lookup_documents(
        docs.select("doc_id", "source", "text"), _row_key(), wanted
    )
    spans = F.col(request).spans

    def with_tokens(words: Column) -> Column:
        return F.transform(
            spans, lambda span: span.withField("tokens", _slice_words(words, span))
        )

    pieces = rows.select(
        "source", F.inline(let(split_words(F.col("text")), with_tokens))
    )
    in_order = F.sort_array(F.collect_list(F.struct("position", "tokens")))
    return pieces.groupBy("shard", "slot", "source").agg(
        F.flatten(in_order.tokens).alias("tokens")
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The mix as rows of ``docs``: each document once for every epoch that takes from it.

    A document that is taken whole is unchanged. Otherwise, its text is the words that were taken,
    each with the blanks that followed it.
    """
    wanted = mixture.spans.groupBy(_span_key(), "position", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("spans"),
        (F.sum("words") == F.max("size")).alias("whole"),
    )
    rows, request = lookup_documents(docs, _row_key(), wanted)
    text, spans = F.col("text"), F.col(request).spans
    excerpts = let(
        F.regexp_extract_all(
            text, F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
        ),
        lambda words: F.flatten(
            F.transform(spans, lambda span: _slice_words(words, span))
        ),
    )
    taken = F.when(F.col(request).whole, text).otherwise(F.array_join(excerpts, ""))
    return rows.withColumn("text", taken).drop(request)


def _span_key() -> Column:
    return F.struct(*DOCUMENT_KEY, "source").alias("key")


def _row_key() -> Column:
    return F.struct(*key_columns(), "source")


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, (span.first_word + 1).cast("int"), span.words.cast("int"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Each source's size and target. Words per weight rise until no further source is used up."""
    weight = "greatest(max(nanvl(double(weight), 0)), 0)"
    weights = weights.groupBy("source").agg(*named_exprs(weight=weight))
    sources = sizes.groupBy("source").agg(*named_exprs(source_size="sum(size)"))
    sources = materialize(
        join_null_safe(sources, weights, ["source"], "left").fillna(0, ["weight"])
    )
    limit = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        used_up = limit <= F.col("weight") * level
        words_left, weight_left = sources.agg(
            F.sum("source_size") * scale - F.sum(F.when(used_up, limit).otherwise(0)),
            F.sum(F.when(~used_up, F.col("weight"))),
        ).first()
        if not weight_left or words_left / weight_left <= level:
            target = F.least(limit, F.col("weight") * level)
            return sources.select("source", "source_size", target.alias("target"))
        level = words_left / weight_left


def _assign_blocks_to_slots(
    targets: DataFrame, seed: int, block_tokens: int, per_shard: int
) -> DataFrame:
    """For each ``shard`` and ``slot``: the ``source, epoch, block`` and its ``tokens`` taken."""
    quotas = (
        targets.filter("round(target) > 0")
        .selectExpr(
            "source",
            "source_size",
            "bigint(round(target)) AS tokens",
            f"ceil(source_size / {block_tokens}) AS blocks",
            f"xxhash64({seed}, source) AS key",
        )
        .selectExpr(
            "*",
            f"tokens DIV source_size * blocks + ceil(tokens % source_size / {block_tokens})"
            " AS quota",
        )
    )
    sources, total = quotas.agg(F.count("*"), F.sum("quota")).first()
    panels = max(1, math.ceil(sources / SOURCES_PER_PANEL))
    shards = max(1, math.ceil((total or 0) / per_shard))
    first_shards = F.sequence(F.lit(0), F.lit(shards - 1), F.lit(SHARDS_PER_REQUEST))
    tasks = min(
        get_shuffle_partitions(targets.sparkSession),
        panels * shards // SHARDS_PER_REQUEST + 1,
    )
    drawn = (
        quotas.groupBy(F.pmod("key", F.lit(panels)).alias("panel"))
        .agg(F.sort_array(F.collect_list(F.struct(*quotas.columns))).alias("sources"))
        .withColumn("first_shard", F.explode(first_shards))
        .repartition(tasks)
        .mapInArrow(
            partial(
                _sample_blocks, shards=shards, seed=seed, block_tokens=block_tokens
            ),
            "shard long, source string, epoch long, block long, tokens long",
        )
    )
    draw = ["source", "epoch", "block"]
    order = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), *draw), *draw)
    # Unwritten, the slots would be taken for as small as the quotas that they come from.
    return materialize(drawn.withColumn("slot", F.row_number().over(order) - 1))


def _sample_blocks(
    requests: Iterator[pa.RecordBatch], shards: int, seed: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    for panel, sources, first in (
        row for batch in requests for row in zip(*batch.columns)
    ):
        quotas = sources.values.field("quota").to_numpy()
        wanted = range(first.as_py(), first.as_py() + SHARDS_PER_REQUEST)
        stream = [seed % (1 << 64), panel.as_py()]
        for shard, before, counts in sample_shard_counts(
            quotas, range(shards), wanted, stream
        ):
            slots = sources.values.take(np.repeat(np.arange(len(counts)), counts))
            draws = np.arange(len(slots)) + np.repeat(
                before + counts - counts.cumsum(), counts
            )
            yield _draws_to_blocks(shard, slots, draws, block_tokens)


def _draws_to_blocks(
    shard: int, slots: pa.StructArray, draws: np.ndarray, block_tokens: int
) -> pa.RecordBatch:
    """Turn each slot's running number in its source into a block. A short last block stays last."""
    size, tokens, blocks, key = (
        slots.field(name).to_numpy()
        for name in ("source_size", "tokens", "blocks", "key")
    )
    epoch, turn = np.divmod(draws, blocks)
    block = turn.copy()
    full = turn < size // block_tokens
    block[full] = permute(turn[full], (size // block_tokens)[full], (key ^ epoch)[full])
    left = np.minimum(size, tokens - epoch * size) - turn * block_tokens
    columns = {
        "shard": np.full(len(slots), shard),
        "source": slots.field("source"),
        "epoch": epoch,
    }
    return pa.record_batch(
        {**columns, "block": block, "tokens": np.minimum(left, block_tokens)}
    )


def _compute_block_spans(
    laid_out: DataFrame, slots: DataFrame, block_tokens: int
) -> DataFrame:
    blocks = (
        f"sequence(begin DIV {block_tokens}, (running_total - 1) DIV {block_tokens})"
    )
    pieces = (
        laid_out.filter("size > 0")
        .withColumn("begin", F.col("running_total") - F.col("size"))
        .withColumn("block", F.explode(F.expr(blocks)))
    )
    start = f"greatest(begin, block * {block_tokens})"
    end = f"least(running_total, block * {block_tokens} + tokens)"
    stretch = named_exprs(first_word=f"{start} - begin", words=f"{end} - {start}")
    return (
        join_null_safe(pieces, slots, ["source", "block"])
        .select(
            "shard",
            "slot",
            "epoch",
            *DOCUMENT_KEY,
            "source",
            "position",
            "size",
            *stretch,
        )
        .filter("words > 0")
    )
