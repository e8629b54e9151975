"""Tests for tokenization, normalization and word counts."""

import pytest

from linkloom import Tokenizer, title_count, tokenize, top_title_statistics, top_titles
from linkloom.operators import words
from tests.support import collect_multiset, collect_by_key, frame, collect_tuples

DELIMITERS = " \t,;.?!-:@[](){}_*/"
STOP_WORDS = ["the", "of", "a"]
TITLES = [
    "The_History_of_Spark",
    "Spark_(software)",
    "History-of-the_Web",
    "A_Web,_a_Graph",
    "SPARK:Graph;spark",
    "",
    "Zebra",
]


@pytest.fixture
def corpus(spark):
    titles_df = frame(spark, [(title,) for title in [*TITLES, None]], "text string")
    return titles_df, "text", STOP_WORDS, DELIMITERS


def test_counts_words_in_titles(corpus):
    expected = {
        "graph": 2,
        "history": 2,
        "software": 1,
        "spark": 4,
        "web": 2,
        "zebra": 1,
    }
    assert collect_by_key(title_count(*corpus)) == expected


def test_top_titles_keeps_lexicographically_larger_ties_and_sorts_ascending(corpus):
    assert collect_tuples(top_titles(*corpus, n=3)) == [
        ("history", 2),
        ("web", 2),
        ("spark", 4),
    ]


@pytest.mark.parametrize(
    "n, values", [(1, [4, 4, 4, 4, 0]), (3, [2, 8, 2, 4, 1]), (10, [1, 12, 1, 4, 1])]
)
def test_top_n_word_count_statistics(corpus, n, values):
    expected = list(zip(["Mean", "Sum", "Min", "Max", "Var"], values, strict=True))
    assert collect_tuples(top_title_statistics(*corpus, n=n)) == expected


@pytest.mark.parametrize("report", [top_titles, top_title_statistics])
@pytest.mark.parametrize("n", [0, -1])
def test_non_positive_n_returns_no_rows(corpus, report, n):
    assert collect_tuples(report(*corpus, n=n)) == []


@pytest.mark.parametrize(
    "text, delimiters, stop_words, expected",
    [
        ("p^q]r\\s&&t-u", "^]\\&&-", [], dict.fromkeys("pqrstu", 1)),
        ("A b\nC\r\nd", "", [], {"a b": 1, "c": 1, "d": 1}),
        ("\tX\t,x,\x00x", ",", [], {"x": 3}),
        ("x, ,The", ",", ["The"], {"": 1, "the": 1, "x": 1}),
        ("x, ,y", ",", [""], {"x": 1, "y": 1}),
        ("aXbxc", "X", [], {"a": 1, "bxc": 1}),
        (" a a", " ", [], {" a": 1, "a": 1}),
        ("a、b😀c😁d", "、😀", [], {"a": 1, "b": 1, "c😁d": 1}),
        ("İ ΟΔΟΣ.Α", " .", [], {"i̇": 1, "οδος": 1, "α": 1}),
    ],
)
def test_tokenization_and_normalization_rules(
    spark, text, delimiters, stop_words, expected
):
    titles_df = frame(spark, [(text,)], "text string")
    assert (
        collect_by_key(title_count(titles_df, "text", stop_words, delimiters))
        == expected
    )


def test_tokenize_preserves_row_id_and_token_position(spark):
    titles_df = frame(
        spark, [(1, ",A,,b"), (2, None), (3, ",")], "id long, text string"
    )
    assert collect_tuples(tokenize(titles_df, "text", ",")) == [
        (1, 1, "A"),
        (1, 2, "b"),
    ]


@pytest.mark.parametrize(
    "view", [Tokenizer.with_words, Tokenizer.occurrences, Tokenizer.counted_words]
)
def test_stop_word_join_fallback_matches_inline_filter(
    spark, corpus, monkeypatch, view
):
    titles_df = corpus[0].union(corpus[0])
    stop_words_df = frame(
        spark, [(word,) for word in [*STOP_WORDS, "zebra", "a", None]], "stop_words"
    )
    inline_tokenizer = Tokenizer(DELIMITERS, stop_words_df, "text")
    monkeypatch.setattr(words, "MAX_INLINE_STOP_WORDS", 2)
    join_tokenizer = Tokenizer(DELIMITERS, stop_words_df, "text")
    assert collect_multiset(view(join_tokenizer, titles_df)) == collect_multiset(
        view(inline_tokenizer, titles_df)
    )
