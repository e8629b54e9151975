"""Title and link-graph analytics for large page collections, on Apache Spark.

This module exports the six standard reports and their building blocks. See the README for an
overview of the rest of the library.
"""

import sys

from pyspark import cloudpickle

from linkloom.operators.degrees import (
    in_degree,
    link_edges,
    link_weights,
    zero_in_degree,
)
from linkloom.operators.leagues import restrict_to_league
from linkloom.operators.ranking import order_results, popularity_rank, top_n
from linkloom.operators.reports import (
    orphan_pages,
    popularity_league,
    title_count,
    top_popular_links,
    top_title_statistics,
    top_titles,
)
from linkloom.operators.statistics import statistics_rows, top_n_statistics
from linkloom.operators.words import (
    Tokenizer,
    count_words,
    normalize_tokens,
    remove_stopwords,
    tokenize,
)
from linkloom.session import build_session
from linkloom.sources.collection import Collection
from linkloom.sources.readers import (
    read_adjacency,
    read_counts,
    read_delimiters,
    read_lines,
    read_lookup,
)
from linkloom.sources.writers import write_key_values, write_keys

__all__ = [
    "Collection",
    "Tokenizer",
    "build_session",
    "count_words",
    "in_degree",
    "link_edges",
    "link_weights",
    "normalize_tokens",
    "order_results",
    "orphan_pages",
    "popularity_league",
    "popularity_rank",
    "read_adjacency",
    "read_counts",
    "read_delimiters",
    "read_lines",
    "read_lookup",
    "remove_stopwords",
    "restrict_to_league",
    "statistics_rows",
    "title_count",
    "tokenize",
    "top_n",
    "top_n_statistics",
    "top_popular_links",
    "top_title_statistics",
    "top_titles",
    "write_key_values",
    "write_keys",
    "zero_in_degree",
]

# Serialize library code with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
