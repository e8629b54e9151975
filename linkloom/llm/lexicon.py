"""Learn lexicons of abusive words and stems from labelled texts in any language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    sqrt,
    try_divide,
)

from linkloom.llm.batches import Words, hash_strings, map_texts, to_list_array
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.skew import skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics

# Maps leetspeak digits and symbols to the letters they stand for.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL"
_STEM_LENGTH = 5
_NOMINATIONS_PER_TEXT = 4
_MIN_NOMINATIONS = 2
_MIN_STRENGTH = 0.25
_CONFIDENCE_Z = 1.64

# Term hashes in ascending order, and the strength of each, from 0 to 1.
Lexicon = tuple[np.ndarray, np.ndarray]


def is_obfuscated(stripped_words: pa.Array) -> pa.Array:
    """Return a mask of the words with leetspeak characters or asterisks between two letters."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(stripped_words))
    matches = pc.match_substring_regex(
        stripped_words.filter(is_non_alpha), _OBFUSCATION_PATTERN
    )
    return pc.replace_with_mask(is_non_alpha, is_non_alpha, matches)


def hash_words_and_stems(stripped_words: pa.Array) -> np.ndarray:
    """Return two rows of hashes: lowercased, deobfuscated words (even) and their stems (odd)."""
    lowered = pc.utf8_lower(stripped_words)
    obfuscated_mask = is_obfuscated(stripped_words)
    decoded = [
        word.translate(_LEETSPEAK_TABLE)
        for word in lowered.filter(obfuscated_mask).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        lowered, obfuscated_mask, pa.array(decoded, lowered.type)
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return np.stack(
        [hash_strings(normalized).view(np.int64) & ~1, stem_hashes.view(np.int64) | 1]
    )


def lookup_strengths(lexicon: Lexicon, terms: np.ndarray) -> np.ndarray:
    """Return the strength of each term, or 0 if it is not in the lexicon."""
    term_hashes, strengths = lexicon
    if not len(term_hashes):
        return np.zeros(terms.shape)
    indices = np.searchsorted(term_hashes, terms).clip(max=len(term_hashes) - 1)
    return np.where(term_hashes[indices] == terms, strengths[indices], 0.0)


def _terms_of_distinct_words(texts: pa.Array) -> pa.Array:
    """Hash each text's distinct words and their stems. A stem appears once per word form."""
    words = Words.of(texts)
    terms = hash_words_and_stems(words.bare_vocabulary())[:, words.codes]
    by_text = np.split(terms, np.cumsum(words.lengths)[:-1], axis=1)
    lists = [
        hashes[:, np.unique(hashes[0], return_index=True)[1]].ravel()
        for hashes in by_text
    ]
    return to_list_array(
        np.concatenate(lists), np.array([len(hashes) for hashes in lists])
    )


def _term_strength(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    """Score how far the Wilson lower bound of a term's toxicity rate exceeds the base rate."""
    z = _CONFIDENCE_Z
    margin = z * sqrt(try_divide(n_toxic * (n_total - n_toxic), n_total) + z * z / 4)
    lower_bound = (n_toxic + z * z / 2 - margin) / (n_total + z * z)
    return (lower_bound - base_rate) / (1 - base_rate)


def learn_lexicons(sample: DataFrame, num_folds: int) -> list[Lexicon]:
    """Learn lexicons from (key, fold, label, text): one per held-out fold, then one on all rows.

    Each toxic text nominates its top few words and stems by strength, and a term needs two
    nominations. This filters out benign words in toxic texts and bounds lexicon size by sample size.
    """
    versions = range(num_folds + 1)
    terms = map_texts(_terms_of_distinct_words, "text", "array<long>")
    tokenized, base_rate = materialize_with_metrics(
        sample.withColumn("terms", terms).drop("text"),
        (count_if(col("label") == 1) + 1) / (count("*") + 2),
    )
    occurrences = tokenized.withColumn("term", explode("terms")).drop("terms")

    def score_out_of_fold(fold: int) -> Column:
        is_train = col("fold") != fold
        return _term_strength(
            count_if(is_train & (col("label") == 1)), count_if(is_train), base_rate
        )

    scored = occurrences.groupBy("term").agg(
        array(*map(score_out_of_fold, versions)).alias("all")
    )
    by_version = scored.selectExpr("term", "posexplode(all) AS (version, strength)")
    candidates = materialize(by_version.where(col("strength") >= _MIN_STRENGTH))
    matches = skew_join(occurrences.where("label = 1"), candidates, "term").where(
        "fold != version"
    )
    top_terms = top_n_per_group(
        matches.distinct().withColumn("is_stem", expr("term & 1")),
        ["key", "version", "is_stem"],
        ["strength", "term"],
        _NOMINATIONS_PER_TEXT,
    )
    nomination_counts = top_terms.groupBy("version", "term", "strength").count()
    entries = (
        nomination_counts.where(col("count") >= _MIN_NOMINATIONS)
        .toArrow()
        .sort_by("term")
    )
    discard(tokenized, candidates)
    lexicons = (entries.filter(pc.field("version") == version) for version in versions)
    return [
        (lexicon["term"].to_numpy(), lexicon["strength"].to_numpy())
        for lexicon in lexicons
    ]
