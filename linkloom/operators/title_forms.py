"""Operations on whole titles: page deduplication and prefix autocomplete.

Titles are compared by their normalized ``form``: the trimmed, lowercased tokens, including stop
words, joined by single spaces. Each edition, including null, is processed independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
)

from linkloom.operators.degrees import link_edges
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.reshaping import union_by_name
from linkloom.operators.skew import skew_join
from linkloom.operators.words import Tokenizer
from linkloom.workspace import discard, materialize, materialize_with_metrics

_INITIAL_PREFIX_LENGTH = 8


def normalize_titles(
    titles: DataFrame, delimiters: str, degrees: DataFrame
) -> DataFrame:
    """Return (page_id, edition, form, in_degree) for titles with a non-empty normalized form."""
    form = array_join(array_remove(Tokenizer(delimiters).pieces(), ""), " ")
    normalized_titles = titles.select("page_id", "edition", form.alias("form"))
    with_degrees = normalized_titles.join(degrees, "page_id", "left").fillna(
        {"in_degree": 0}
    )
    return materialize(with_degrees).where("form != ''")


def build_redirects(normalized_titles: DataFrame) -> DataFrame:
    """Map each duplicate to the most linked page with the same form, as (page_id, survivor_id)."""
    survivor_id = F.max(struct("in_degree", "page_id"))["page_id"].alias("survivor_id")
    groups = normalized_titles.groupBy("edition", "form").agg(
        survivor_id, count("*").alias("pages")
    )
    duplicates = skew_join(
        normalized_titles, groups.where("pages > 1"), ["edition", "form"]
    )
    return duplicates.where("page_id != survivor_id").select("page_id", "survivor_id")


def redirect_links(adjacency: DataFrame, redirects: DataFrame) -> DataFrame:
    """Apply ``redirects`` to both ends of every link and return (src, dst, link_cnt, moved_cnt)."""
    links = link_edges(adjacency)
    for end in ("src", "dst"):
        links = skew_join(links, redirects.toDF(end, f"new_{end}"), end, "left")
    is_redirected = coalesce("new_src", "new_dst").isNotNull()
    pairs = links.groupBy(
        *(coalesce(f"new_{end}", end).alias(end) for end in ("src", "dst"))
    )
    return pairs.agg(
        count("*").alias("link_cnt"), count_if(is_redirected).alias("moved_cnt")
    )


def build_prefix_completions(normalized_titles: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` completions of each prefix by in-degree.

    The output is (edition, prefix, place, page_id, in_degree). A prefix is omitted if its parent,
    one character shorter, already lists all of its own matches. Prefixes are generated in batches,
    doubling the maximum length each time, and only for titles that are still ambiguous.
    """
    keys = ["edition", "prefix"]
    batches = []
    processed_length = 0
    remaining = normalized_titles
    remaining_count = 1
    while remaining_count:
        max_length = max(2 * processed_length, _INITIAL_PREFIX_LENGTH)
        lengths = sequence(
            lit(processed_length + 1), least(length("form"), lit(max_length))
        )
        prefixes = remaining.withColumn("length", explode(lengths)).select(
            "edition", left("form", "length").alias("prefix"), "page_id", "in_degree"
        )
        # Keep one extra match to detect prefixes with more than n matches.
        top_matches = materialize(
            top_n_per_group(prefixes, keys, ["in_degree", "page_id"], n + 1)
        )
        batches.append(top_matches)
        longer_titles = remaining.where(length("form") > max_length)
        longer_titles = longer_titles.withColumn(
            "prefix", left("form", lit(max_length))
        )
        ambiguous = top_matches.where(
            (col("place") > n) & (length("prefix") == max_length)
        ).select(keys)
        previous, processed_length = remaining, max_length
        remaining, remaining_count = materialize_with_metrics(
            skew_join(longer_titles, ambiguous, keys, "left_semi"), count("*")
        )
        discard(previous)

    ranked = union_by_name(batches)
    completions = ranked.where(col("place") <= n)
    completions = completions.withColumn("parent", left("prefix", length("prefix") - 1))
    ambiguous_parents = ranked.where(col("place") > n).selectExpr(
        "edition", "prefix AS parent"
    )
    children = skew_join(
        completions, ambiguous_parents, ["edition", "parent"], "left_semi"
    )
    return children.union(completions.where("parent = ''")).select(
        *keys, "place", "page_id", "in_degree"
    )
