"""Parsers for raw adjacency lines and saved count lines.

Each returns ``ParsedLines``, which lets the caller choose whether malformed lines fail the job,
are quarantined or are dropped.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    to_json,
    when,
)

from linkloom.functions.integers import BIGINT_PATTERN, parse_strict_integer
from linkloom.workspace import materialize

KeyType = Literal["string", "long"]

_SIGNED_DIGITS = "[+-]?[0-9]+"
_WHITESPACE = r"[\x00-\x20]*+"
# Padding allowed around a target. Excludes space and tab, which delimit targets.
_PADDING = r"[\x00-\x08\x0a-\x1f]*+"
_SOURCE = rf"\A{_WHITESPACE}{BIGINT_PATTERN}{_WHITESPACE}:"
_TARGET = rf"[ \t]*+{_PADDING}{BIGINT_PATTERN}{_PADDING}(?=[ \t:]|\z)"
# The quantifier is possessive, so the matcher's stack does not grow with the number of targets.
_ADJACENCY_LINE = rf"{_SOURCE}(?:{_TARGET})*+[ \t]*+(?::|\z)"


@dataclass(frozen=True)
class ParsedLines:
    """Raw lines with expressions for their validity, parsed ``fields`` and rejection ``reason``."""

    lines: DataFrame
    text_col: str
    is_valid: Column
    reason: Column
    fields: Mapping[str, Column]

    def valid(self) -> DataFrame:
        """Return the parsed fields of the well-formed lines, with the other input columns."""
        return self._fields_where(self.is_valid)

    def strict(self) -> DataFrame:
        """Like ``valid``, but fail the job on a malformed line and include it in the error."""
        row_json = to_json(struct(*self.lines.columns), {"ignoreNullFields": "false"})
        error = raise_error(
            format_string("malformed line (%s): %s", self.reason, row_json)
        )
        return self._fields_where(self.is_valid | error.cast("boolean"))

    def rejects(self) -> DataFrame:
        """Return the raw malformed lines, each with its rejection ``reason``."""
        return self.lines.where(~self.is_valid).withColumn("reason", self.reason)

    def sorted_out(self) -> tuple[DataFrame, DataFrame]:
        """Split the lines into ``valid`` and ``rejects`` in a single materialized pass."""
        is_valid = col("_is_valid")
        parsed_cols = {
            name: when(is_valid, field) for name, field in self.fields.items()
        }
        error_details = {self.text_col: col(self.text_col), "reason": self.reason}
        reject_cols = {
            name: when(~is_valid, value) for name, value in error_details.items()
        }
        flagged = self.lines.withColumn("_is_valid", self.is_valid)
        parsed = materialize(
            flagged.withColumns(parsed_cols | reject_cols).drop("_is_valid")
        )
        valid = parsed.where("reason IS NULL").drop(*reject_cols)
        return valid, parsed.where("reason IS NOT NULL").drop(*parsed_cols)

    def _fields_where(self, condition: Column) -> DataFrame:
        return (
            self.lines.where(condition)
            .withColumns(dict(self.fields))
            .drop(self.text_col)
        )


def parse_adjacency(lines: DataFrame, text_col: str = "line") -> ParsedLines:
    """Parse ``page: target target ...`` into ``page_id`` and ``links``.

    Targets are separated by spaces or tabs, and there may be none. A second colon and anything
    after it are ignored. An id may have a sign, leading zeros, and control characters around it.
    """
    line = coalesce(text_col, lit(""))
    reason = (
        when(line.rlike(rf"\A{_WHITESPACE}\z"), "blank")
        .when(~line.contains(":"), "no_colon")
        .when(~line.rlike(_SOURCE), "bad_source")
        .otherwise("bad_target")
    )
    source = regexp_extract(substring_index(line, ":", 1), _SIGNED_DIGITS, 0)
    target_text = substring_index(substring_index(line, ":", 2), ":", -1)
    targets = regexp_extract_all(target_text, lit(_SIGNED_DIGITS), 0)
    fields = {
        "page_id": source.try_cast("long"),
        "links": targets.try_cast("array<long>"),
    }
    return ParsedLines(lines, text_col, line.rlike(_ADJACENCY_LINE), reason, fields)


def parse_counts(
    lines: DataFrame, key_type: KeyType = "string", text_col: str = "line"
) -> ParsedLines:
    """Parse ``key<TAB>count`` into ``key`` and ``cnt``.

    The line is split on its last tab, so a word may contain tabs or be empty. Nothing is trimmed.
    """
    if key_type not in ("string", "long"):
        raise ValueError(f"key_type must be 'string' or 'long', not {key_type!r}")
    line = coalesce(text_col, lit(""))
    count_text = substring_index(line, "\t", -1)
    key_text = left(line, length(line) - length(count_text) - 1)
    key = key_text if key_type == "string" else parse_strict_integer(key_text)
    count = parse_strict_integer(count_text)
    reason = (
        when(~line.contains("\t"), "no_tab")
        .when(count.isNull(), "bad_count")
        .when(key.isNull(), "bad_key")
    )
    return ParsedLines(
        lines, text_col, reason.isNull(), reason, {"key": key, "cnt": count}
    )
