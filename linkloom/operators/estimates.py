"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from linkloom.functions.dates import utc_month
from linkloom.functions.sketches import count_min_cells, distinct_estimate
from linkloom.operators.degrees import in_and_out_degrees, link_edges
from linkloom.operators.events import valid_adds
from linkloom.operators.reshaping import cohort_rollup
from linkloom.operators.skew import skew_join
from linkloom.operators.words import Tokenizer

# 2**13 HyperLogLog registers: a standard error of 1.15% in about 4 kB.
_LG_REGISTERS = 13
# A frequent-items sketch with _COUNTERS_PER_ERROR / error counters meets that error bound.
_COUNTERS_PER_ERROR = 4
_MERGE_GROUPS = 256
_QUANTILE_ACCURACY = 10_000


def build_vocabulary_sketches(titles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build one (edition, month_start, word_cnt, sketch) row per cohort that has words."""
    words = tokenizer.occurrences(
        titles, "edition", utc_month("created_at").alias("month_start")
    )
    # The sketch ignores empty strings, so hash the words first to count them too.
    sketch = hll_sketch_agg(xxhash64("word"), _LG_REGISTERS)
    return words.groupBy("edition", "month_start").agg(
        count("*").alias("word_cnt"), sketch.alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct words per cohort, per edition and overall."""
    return cohort_rollup(
        sketches,
        F.sum("word_cnt").alias("word_cnt"),
        distinct_estimate(hll_union_agg("sketch")).alias("est_words"),
    )


def find_heavy_hitters(
    words: DataFrame, share: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Return (word, est_cnt, total_cnt) for words above ``share`` of all occurrences, in one pass.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. Counts are
    never underestimated, and are overestimated by at most ``error`` times the total.
    """
    if not 0 < 2 * error <= share:
        raise ValueError("error must be positive and at most half of share")
    num_counters = math.ceil(_COUNTERS_PER_ERROR / error)
    k = math.ceil(1 / (share - error))
    partial_sketches = words.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        count("*").alias("total_cnt"),
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total_cnt").alias("total_cnt"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {k})")).alias("word", "est_cnt")
    return merged.select(top_k, "total_cnt").where(
        col("est_cnt") > col("total_cnt") * share
    )


def estimate_distinct_linkers(events: DataFrame) -> DataFrame:
    """Estimate how many distinct pages ever added a link to each page."""
    linker_count = distinct_estimate(hll_sketch_agg("src", _LG_REGISTERS)).alias(
        "est_linkers"
    )
    return valid_adds(events).groupBy(col("dst").alias("page_id")).agg(linker_count)


def estimate_degree_quantiles(
    adjacency: DataFrame, per_mille: Sequence[int] = (250, 500, 750, 900, 990, 999)
) -> DataFrame:
    """Estimate in- and out-degree quantiles as (direction, per_mille, est_degree).

    The rank error is at most 0.01%.
    """
    degrees = in_and_out_degrees(adjacency).toDF("page_id", "in", "out")
    probabilities = [q / 1000 for q in per_mille]
    quantiles = (
        degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction")
        .agg(
            percentile_approx("degree", probabilities, _QUANTILE_ACCURACY).alias(
                "est_degree"
            )
        )
        .withColumn("per_mille", lit(list(per_mille)).cast("array<long>"))
    )
    return quantiles.select("direction", inline(arrays_zip("per_mille", "est_degree")))


@dataclass(frozen=True)
class InLinkSketch:
    """A Count-Min sketch of in-link counts, stored as a table of at most ``depth * width`` cells.

    Counts are never underestimated. The probability of overestimating by more than e / ``width`` of
    all links is at most exp(-``depth``). With the defaults, the error exceeds 0.001% of the links
    with a probability of at most 0.25%.
    """

    depth: int = 6
    width: int = 272_000

    def build(self, adjacency: DataFrame) -> DataFrame:
        """Build the sketch as (cell, cnt) rows. Partial sketches merge by summing each cell."""
        degrees = link_edges(adjacency).groupBy("dst").count()
        cell = explode(count_min_cells("dst", self.depth, self.width)).alias("cell")
        return (
            degrees.select(cell, "count")
            .groupBy("cell")
            .agg(F.sum("count").alias("cnt"))
        )

    def estimate(self, cells: DataFrame, pages: DataFrame) -> DataFrame:
        """Add ``est_in_degree`` to rows that have a ``page_id``."""
        cell = explode(count_min_cells("page_id", self.depth, self.width))
        probes = pages.select("page_id").distinct().withColumn("cell", cell)
        min_count = F.min(coalesce("cnt", lit(0))).alias("est_in_degree")
        estimates = probes.join(cells, "cell", "left").groupBy("page_id").agg(min_count)
        return skew_join(pages, estimates, "page_id")
