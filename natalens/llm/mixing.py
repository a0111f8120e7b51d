"""Mix sources to target weights and shard the result without computing a global shuffle order.

Each source is packed into blocks of whole documents. Every epoch over a source reshuffles all its blocks, and the
concatenated epochs form the source's sampling sequence. Its quota is the number of blocks needed to reach its target.
A binary tree over the shards splits all quotas at each node with a multivariate hypergeometric draw, so each shard is
composed as if all sampled blocks had been shuffled globally. Each shard then takes its own range of every sampling
sequence, which determines the documents in the mix, and shuffles them locally. Only narrow metadata rows are shuffled
until the texts are joined back.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.llm.rows import content_hash, with_documents
from natalens.operators.joins import lookup_join
from natalens.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BITS = 12
_LEVELS_PER_STEP = 8


@dataclass(frozen=True)
class MixPlan:
    """The sampling and shard assignment plan for a mix.

    ``documents`` has one row per input row: ``doc_id``, the word counts ``size``, ``source_size``, ``target`` and
    ``taken``, its ``source``, and its assigned ``shards`` in ascending order. ``placements`` has one row per sampled
    occurrence of a document: ``doc_id``, ``content_hash``, ``source``, ``repeat`` (zero-based), ``shard`` and
    ``shuffle_key``, the sort key within the shard.
    """

    documents: DataFrame
    placements: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan how often each document is sampled, and assign the samples to shards of about ``shard_blocks`` blocks.

    ``weights`` maps each ``source`` to its weight (0 if missing), or is a sequence cycled over the sources in code
    point order, nulls last. The word budget is ``share`` of all words, allocated to the sources by weight. Each target
    is capped at ``max_repeats`` times the source size, and the excess is redistributed to the other sources by weight.
    A block holds about ``block_words`` words. The last sampled block is truncated at the document boundary nearest the
    target, so a source misses its target by at most half its longest document. The result depends only on the input
    rows and ``seed``.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled. Rows with
    null or duplicate ids are treated as ordinary documents. Other columns are ignored. Empty input gives empty output.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id", content_hash("source"), "source", word_count.alias("size")
        )
    )
    targets = materialize(_targets(doc_sizes, weights, share, max_repeats))
    packed = materialize(
        _in_blocks(
            lookup_join(doc_sizes, targets, ["source"], nulls_match=True),
            block_words,
            seed,
        )
    )
    shuffled_blocks = materialize(_decks(packed, seed))

    quotas = (
        shuffled_blocks.where("drawn_before < target")
        .groupBy("source_no")
        .agg(F.count("*").alias("quota"))
    )
    n_shards = max(
        1, math.ceil((quotas.agg(F.sum("quota")).first()[0] or 0) / shard_blocks)
    )
    sampled_blocks = shuffled_blocks.drop("target").join(
        _deal_draws(quotas, n_shards, seed).hint("shuffle_hash"), ["source_no", "draw"]
    )
    sampled_docs = packed.join(
        sampled_blocks.hint("shuffle_hash"), ["source_no", "block"]
    ).where("size > 0 AND drawn_before + offset - block_offset + size / 2 < target")

    join_keys = ["source_no", "offset", "size"]
    doc_shards = sampled_docs.groupBy(join_keys).agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    documents = packed.join(doc_shards, join_keys, "left").withColumn(
        "shards", F.coalesce("shards", F.array())
    )
    sampled_words = (F.col("size") * F.size("shards")).alias("taken")
    shuffle_key = F.xxhash64(
        F.lit(seed), "shard", "source_no", "offset", "repeat"
    ).alias("shuffle_key")
    return MixPlan(
        documents.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "shards"
        ),
        sampled_docs.select(
            "doc_id", "content_hash", "source", "repeat", "shard", shuffle_key
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per sampled occurrence, with each shard in one partition in shuffled order.

    All columns are preserved. Null and empty texts are excluded. If several rows have the same id, text and source,
    one of them is used for all their occurrences. Empty input gives empty output.
    """
    sampled_docs = with_documents(plan.placements, docs, "source")
    return (
        sampled_docs.repartition("shard")
        .sortWithinPartitions("shard", "shuffle_key")
        .select("document.*")
    )


def draw_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample of ``size`` items, for any 64-bit category ``counts``.

    Every item is selected with the same probability, and any surplus or shortfall is corrected in the same way. Each
    step treats all items equally, so all subsets are equally likely. The error shrinks to its square root per step.
    """
    sampled = np.zeros_like(counts)
    while shortfall := size - sampled.sum():
        candidates = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(
            candidates, abs(shortfall) / candidates.sum()
        )
    return sampled


def split_quotas(
    low: int, high: int, offsets: np.ndarray, counts: np.ndarray, seed: int, levels: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Recursively split the quotas of shards ``[low, high)`` up to ``levels`` deep, and yield the resulting nodes.

    For each source, a node holds ``counts`` draws starting at ``offsets``. Its children partition those draws exactly.
    """
    if levels == 0 or high - low == 1:
        yield low, high, offsets, counts
        return
    middle = (low + high) // 2
    left_size = int(counts.sum()) * (middle - low) // (high - low)
    left_counts = draw_hypergeometric(
        np.random.default_rng([seed, low, high]), counts, left_size
    )
    yield from split_quotas(low, middle, offsets, left_counts, seed, levels - 1)
    yield from split_quotas(
        middle, high, offsets + left_counts, counts - left_counts, seed, levels - 1
    )


def _targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its ``source_no``, ``source_size`` and ``target`` word count.

    Sources reach their caps in order of cap / weight. Fixing the first k sources at their caps leaves the others a
    budget per unit of weight. Redistributing the excess converges to the maximum of that budget over all k.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weight = F.col("weight")
    cap = max_repeats * F.col("source_size")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_no")
    capped_words = (
        F.sum(cap).over(
            cap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    per_weight = F.try_divide(
        F.sum("source_size").over(global_window) * float(share) - capped_words,
        uncapped_weight,
    )
    target = F.when(
        weight > 0, F.least(cap, weight * F.max("per_weight").over(global_window))
    ).otherwise(0.0)
    weighted = numbered.withColumn("weight", _source_weight(weights)).withColumn(
        "per_weight", per_weight
    )
    return weighted.select("source", "source_no", "source_size", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "weights must be one or more finite numbers, none of them negative"
        )
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_no") % len(values)]
    cases = (
        F.when(F.col("source").eqNullSafe(source), value)
        for source, value in zip(weights, values)
    )
    return F.coalesce(*cases, F.lit(0.0))


def _in_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its shuffled source, and the ``block`` containing its midpoint."""
    with_offsets = _shuffle_with_prefix_sums(
        doc_sizes, ["source_no"], ["doc_id", "content_hash"], seed, offset=F.col("size")
    )
    return with_offsets.withColumn(
        "block", F.expr(f"(2 * offset + size) div {2 * block_words}")
    )


def _decks(packed: DataFrame, seed: int) -> DataFrame:
    """Build each source's sampling sequence by shuffling all its blocks once per required epoch.

    ``draw`` is a block's index in the sequence, and ``drawn_before`` is the word count of all preceding blocks.
    """
    blocks = packed.where("size > 0 AND target > 0").groupBy(
        "source_no", "source_size", "target", "block"
    )
    block_stats = blocks.agg(
        F.min("offset").alias("block_offset"), F.sum("size").alias("words")
    )
    epochs = block_stats.withColumn(
        "repeat", F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
    )
    shuffled = _shuffle_with_prefix_sums(
        epochs,
        ["source_no", "repeat"],
        ["block"],
        seed,
        draw=F.lit(1),
        drawn_before=F.col("words"),
    )
    return shuffled.drop("source_size", "words")


def _shuffle_with_prefix_sums(
    rows: DataFrame, within: list[str], id_cols: list[str], seed: int, **values: Column
) -> DataFrame:
    """Order each source's rows by ``within`` and then randomly, and add an exclusive prefix sum of each of ``values``.

    The sums are computed in slices of that order to avoid skew from large sources.
    """
    ranked = rows.withColumn("rank", F.xxhash64(F.lit(seed), *within, *id_cols))
    sliced = ranked.withColumn("slice", F.shiftright("rank", 64 - _SLICE_BITS))
    keys = [*within, "slice"]

    def prefix_sum(
        value: Column, partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals = sliced.groupBy(keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    slice_offsets = totals.withColumns(
        {name: prefix_sum(F.col(name), ["source_no"], keys) for name in values}
    )
    sums = {
        name: F.col(name) + prefix_sum(value, keys, ["rank", *id_cols])
        for name, value in values.items()
    }
    return sliced.join(slice_offsets, keys).withColumns(sums).drop("rank", "slice")


def _deal_draws(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign every ``draw`` of each source to a ``shard``. Each iteration splits the current tree nodes in parallel."""

    def split_node(node: pd.DataFrame) -> pd.DataFrame:
        node = node.sort_values("source_no")
        root = (
            int(node["low"].iloc[0]),
            int(node["high"].iloc[0]),
            node["first"].to_numpy(),
            node["count"].to_numpy(),
        )
        descendants = pd.concat(
            node.assign(low=low, high=high, first=offsets, count=counts)
            for low, high, offsets, counts in split_quotas(
                *root, seed, _LEVELS_PER_STEP
            )
        )
        return descendants[descendants["count"] > 0]

    nodes = quotas.selectExpr(
        "source_no",
        "0L AS low",
        f"{n_shards}L AS high",
        "0L AS first",
        "quota AS count",
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STEP):
        nodes = nodes.groupBy("low", "high").applyInPandas(split_node, nodes.schema)
    return nodes.selectExpr(
        "source_no",
        "explode(sequence(first, first + count - 1)) AS draw",
        "low AS shard",
    )
