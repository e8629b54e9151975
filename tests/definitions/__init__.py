"""Pure-Python reference implementations of the exact analyses, for small datasets.

Each function is named after its analysis, takes a ``Data`` and returns the expected rows, with the
columns declared in ``reference_implementation``.
"""

from tests.definitions import feed, links, words
from tests.definitions.data import DEFINITIONS, Data

__all__ = ["DEFINITIONS", "Data", "feed", "links", "words"]
