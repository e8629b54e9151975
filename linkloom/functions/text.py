"""Column expressions for tokenizing text and normalizing tokens."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_extract_all, regexp_replace

LINE_BREAKS = "\r\n"
# Code points U+0000 through U+0020 (space). Non-breaking spaces are not trimmed.
TRIMMED_CHARACTERS = "".join(map(chr, range(0x21)))


def _escape_char_class(characters: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in sorted(characters))


def tokens(text: Column | str, delimiters: str) -> Column:
    """Split text into non-empty tokens on line breaks and any character in ``delimiters``.

    A negated character class is several times slower if it contains a character outside Latin-1,
    so those delimiters are replaced with line breaks first.
    """
    non_latin1_delimiters = {
        character for character in delimiters if ord(character) > 0xFF
    }
    if non_latin1_delimiters:
        text = regexp_replace(
            text, f"[{_escape_char_class(non_latin1_delimiters)}]", "\n"
        )
    latin1_delimiters = set(delimiters + LINE_BREAKS) - non_latin1_delimiters
    return regexp_extract_all(
        text, lit(f"[^{_escape_char_class(latin1_delimiters)}]+"), 0
    )


def normalized(token: Column) -> Column:
    """Trim and lowercase a token. The result may be an empty string."""
    return lower(btrim(token, lit(TRIMMED_CHARACTERS)))
