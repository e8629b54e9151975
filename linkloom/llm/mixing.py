"""Mix sources to target weights, with a cap on the number of epochs per source.

Target sizes come from capped water-filling. Each source is repeated for as many full epochs as its
target allows, and the remainder is sampled from the front of a seeded shuffle of its documents. The
plan has one row per source, so applying it takes a join and a comparison: texts are never sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.integers import sum_where
from linkloom.operators.ordered import add_row_numbers
from linkloom.operators.skew import get_shuffle_partitions, skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_KEY_BITS = 62


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = add_row_numbers(materialize(sources), [], ["is_null", "source"], "place")
    weights = lit([float(weight) for weight in cycle])
    weight = weights[((col("place") - 1) % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` to materialized (source_size, weight) rows, splitting ``budget`` by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight
    until no source exceeds its cap. If all sources are capped, the remaining budget is unallocated.
    """
    cap = col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * level >= cap
        capped_count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            sum_where(is_capped, cap),
            sum_where(~is_capped, "weight"),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = (budget - capped_total) / uncapped_weight
        prev_capped_count = capped_count


def _shuffle_key(seed: int) -> Column:
    """Return a document's sort key in the seeded shuffle."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SHUFFLE_KEY_BITS
    )


def _cumulative_size_before(order_by: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_by)) - col(
        "size"
    )


def _compute_cutoffs(
    sizes: DataFrame, buckets: DataFrame, remainders: DataFrame, shift: int
) -> DataFrame:
    """Return (source, cutoff), the shuffle key threshold for each source's partial epoch.

    The total size of the documents below the cutoff is as close as possible to ``remainder``. A
    histogram of the shuffle keys locates the bucket containing the cutoff, so only the documents in
    that bucket are sorted.
    """
    cumulative = skew_join(
        buckets.withColumn("before", _cumulative_size_before("bucket")),
        remainders,
        "source",
    )
    cutoff_buckets = cumulative.where(
        "before <= remainder AND remainder < before + size"
    ).selectExpr("source", "bucket", "remainder - before AS wanted")
    bucket_docs = skew_join(sizes, cutoff_buckets, ["source", "bucket"])
    key_sizes = bucket_docs.groupBy("source", "bucket", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    is_sampled = _cumulative_size_before("draw") + col("size") / 2 < col("wanted")
    cutoff = when(is_sampled, col("draw") + 1).otherwise(shiftleft("bucket", shift))
    return (
        key_sizes.withColumn("cutoff", cutoff)
        .groupBy("source")
        .agg(F.max("cutoff").alias("cutoff"))
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that sets the number of copies of each document. Create one with ``plan``."""

    sources: DataFrame
    sizes: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_ratio: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
    ) -> "Mixture":
        """Allocate ``budget_ratio`` times the word count of ``docs`` across sources by weight.

        ``docs`` has rows (doc_id, text, source) and ``weights`` has rows (source, weight). Null is
        a valid source. Multiple weights for a source are summed, and a missing, null or negative
        weight counts as 0. A null text has no words. Documents are never split, so a source misses
        its target by at most half a document. Duplicate rows all count and get the same number of
        copies. Empty input gives an empty mixture. The result depends on the seed and the rows,
        never on their order or partitioning.
        """
        shift = (
            _SHUFFLE_KEY_BITS - get_shuffle_partitions(docs.sparkSession).bit_length()
        )
        word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        with_sizes = docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _shuffle_key(seed).alias("draw"),
        )
        bucketed = with_sizes.withColumn("bucket", shiftright("draw", shift))
        sizes, total_words = materialize_with_metrics(bucketed, F.sum("size"))
        buckets = materialize(
            sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
        )

        source_weights = weights.select("source", col("weight").cast("double"))
        source_stats = (
            buckets.unionByName(source_weights, allowMissingColumns=True)
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                greatest(F.sum("weight"), lit(0.0)).alias("weight"),
            )
        )
        source_stats = materialize(source_stats.where("source_size IS NOT NULL"))
        targets = allocate_budget(
            source_stats, budget_ratio * (total_words or 0), max_epochs
        ).withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        remainders = targets.selectExpr(
            "source", "target - epochs * source_size AS remainder"
        )
        cutoffs = _compute_cutoffs(sizes, buckets, remainders, shift)
        sources = materialize(
            skew_join(targets, cutoffs, "source", "left").fillna({"cutoff": 0})
        )
        discard(buckets, source_stats)
        return cls(sources, sizes, seed)

    def report(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, copies) per planned row."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        with_copies = self._with_copies(self.sizes)
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each row of ``docs``, preserving all columns."""
        keyed_docs = docs.select(
            struct("*").alias("doc"), "source", _shuffle_key(self.seed).alias("draw")
        )
        repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
        return self._with_copies(keyed_docs).select("doc", repeats).select("doc.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = expr("epochs + int(draw < cutoff)")
        return skew_join(df, self.sources, "source").withColumn("copies", copies)
