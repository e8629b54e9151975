"""Convert texts to token ids with a pretrained tokenizer, encoding each distinct word once."""

import codecs
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkloom.llm.batches import to_bytes_and_offsets, to_binary_array

ID_DTYPE = np.dtype("<u4")

_WHITESPACE = " \t\n\r"
_PUNCTUATION = ".,;:!?#$%&*"
# Latin or Cyrillic letters with an optional leading space, which byte-level BPE treats as one word.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Byte-level BPE maps non-printable Latin-1 bytes to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether tokens are guaranteed not to cross the boundaries found by ``_word_starts``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.startswith("<")
            and not (
                token.lstrip
                or token.rstrip
                or set(token.content) & set(_WHITESPACE + _PUNCTUATION)
            )
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where byte-level BPE starts a new word regardless of context.

    These are whitespace after a visible character, an ASCII letter after a visible character and a
    single line feed, and punctuation after an ASCII letter.
    """
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ends_visible_char[:-1] & _byte_mask(_WHITESPACE)[data[1:]]
    is_start[2:-1] |= ends_visible_char[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_start[1:-1] |= is_letter[:-1] & _byte_mask(_PUNCTUATION)[data[1:]]
    return is_start


class Encoder:
    """Produces the same ids as the wrapped tokenizer, without adding special tokens.

    Byte-level BPE encodes words independently, so texts are split into words, which are
    deduplicated before encoding. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(self._tokenizer)

    def encode(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (concatenated token ids, token count per text) for each batch of non-null texts."""
        span_batches, text_offsets = zip(*map(self._spans, batches), strict=True)
        span_batches = pa.chunked_array(span_batches).unify_dictionaries().chunks
        encoded = self._encode_each(span_batches[0].dictionary)
        for spans, offsets in zip(span_batches, text_offsets, strict=True):
            id_bytes, span_offsets = to_bytes_and_offsets(encoded.take(spans.indices))
            yield id_bytes.view(ID_DTYPE), np.diff(
                span_offsets[offsets]
            ) // ID_DTYPE.itemsize

    def _spans(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable spans; return the spans and text offsets into them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = (
            _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, span_offsets).dictionary_encode(), np.searchsorted(
            span_offsets, text_offsets
        )

    def _encode_each(self, spans: pa.Array) -> pa.Array:
        """Return each span's token ids. Single words skip pre-tokenization, which costs more than BPE."""
        is_word = np.asarray(
            pc.match_substring_regex(spans.cast(pa.string()), _SINGLE_WORD_PATTERN)
        )
        tokenize_word = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for span, use_fast_path in zip(
            np.asarray(spans), is_word & self._by_word, strict=True
        ):
            if use_fast_path:
                byte_level_word, _ = codecs.charmap_decode(
                    span, "strict", _BYTE_TO_UNICODE
                )
                ids.fromlist([token.id for token in tokenize_word(byte_level_word)])
            else:
                ids.fromlist(
                    self._tokenizer.encode(span.decode(), add_special_tokens=False).ids
                )
            offsets.append(len(ids))
        return to_binary_array(
            np.asarray(ids, ID_DTYPE), np.asarray(offsets) * ID_DTYPE.itemsize
        )
