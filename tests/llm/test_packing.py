"""Tests for tokenization, swap-based bin packing, and round-tripping packed sequences."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm import queries
from linkloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from linkloom.llm.packing import assemble_sequences, pack_pieces, tokenize_to_pieces
from linkloom.llm.token_ids import ID_DTYPE, Encoder
from tests.llm.made_up import documents, edge_case_documents, prose
from tests.support import collect_multiset

# Synthetic fragments chosen to cover every boundary at which a tokenizer might split.
FRAGMENTS = [*" \t\n\r\x00\x1c\x85\xa0\u2003\u3000.,!'|<7aZé×ж語😀"]
FRAGMENTS += ["  ", "'s", "'ll", "<|endoftext|>", " Straße", "í"]
LONG_AND_EDGE_CASE_DOCUMENTS = [
    (1, " a" * 1023, ""),
    (2, " a" * 1024, ""),
    *edge_case_documents(),
]


def load(filename="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = load(request.param)
    return tokenizer, Encoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_encoder_ids_match_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    _, (ids, sizes) = encoder.encode(
        [pa.array(texts[:1]), pa.array(["skipped", *texts])[1:]]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_pieces_and_never_increase_bin_count(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = list(improve_by_swaps(initial_bins, 30).elements())
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert len(bins) <= initial_bins.total() and all(
        0 < sum(contents) <= 30 for contents in bins
    )


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    initial_bins = best_fit_decreasing([4] * 200 + [3] * 400, 10)
    assert (initial_bins.total(), improve_by_swaps(initial_bins, 10).total()) == (
        234,
        200,
    )
    rng = random.Random(0)
    lengths = [rng.randrange(200, 500) for _ in range(3_000)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    lower_bound = sum(lengths) / 1024
    num_bins = improve_by_swaps(initial_bins, 1024).total()
    assert num_bins < 0.97 * initial_bins.total() and num_bins - lower_bound < 0.6 * (
        initial_bins.total() - lower_bound
    )


def test_swaps_move_small_pieces_out_of_full_bin():
    bins = Counter({(2, 2, 6): 1, (4,): 1, (8,): 2})
    assert improve_by_swaps(bins, 10) == Counter({(4, 6): 1, (2, 8): 2})


def assert_packed(packed, rows):
    """Validate every piece and offset, and return the number of sequences above the lower bound."""
    tokenizer, expected = load(), Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            piece_tokens = np.array(ids[start:end], ID_DTYPE)
            expected[
                doc_id,
                piece,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
            ] += 1
    assert (
        collect_multiset(
            packed.select("doc_id", "piece", "start", "length", "ids_crc32")
        )
        == expected
    )
    sequence_lengths = defaultdict(int)
    for row in (
        packed.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert row.offset == sequence_lengths[row.sequence_id] <= 1024 - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / 1024)


@pytest.mark.parametrize("rows", [LONG_AND_EDGE_CASE_DOCUMENTS, []])
def test_packs_edge_cases_and_empty_input(spark, rows):
    assert (
        assert_packed(queries.build_training_sequences(documents(spark, rows)), rows)
        == 0
    )


def test_sample_document_packing_is_near_optimal(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    assert assert_packed(queries.packed_pieces(spark, sample_dir), rows) <= 2


def test_sequences_from_multiple_pools_decode_to_original_documents(spark):
    rng, tokenizer = random.Random(0), load()
    texts = [prose(rng, rng.randrange(1, 12)) for _ in range(200)] + [
        "A hot row."
    ] * 100
    pieces = tokenize_to_pieces(
        documents(spark, [(1, text, "") for text in texts]), tokenizer, 50256, 64
    )
    decoded = []
    for row in assemble_sequences(pack_pieces(pieces, 64, pool_tokens=4_000)).collect():
        ids = np.frombuffer(row.token_ids, ID_DTYPE)
        assert len(ids) <= 64
        decoded += [
            tokenizer.decode(piece_tokens.tolist())
            for piece_tokens in np.split(ids, row.offsets[1:])
        ]
    assert sorted(decoded) == sorted(texts)
