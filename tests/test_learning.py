"""Test ML models on held-out rows and synthetic data with known structure."""

import math
import random
from collections import defaultdict
from statistics import mode

import numpy as np
import pytest

from linkloom import Tokenizer
from linkloom.learning import title_models
from linkloom.learning.themes import discover_themes
from linkloom.learning.topic_spreading import propagate_topics
from tests.support import collect_by_key, frame, collect_tuples


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def themed_titles(spark):
    """Generate titles for two themes, identified by word prefix ("a" or "b"), plus edge cases."""
    rng = random.Random(0)
    titles = [
        (i, " ".join(f"{'ab'[i % 2]}{rng.randrange(10)}" for _ in range(6)))
        for i in range(200)
    ]
    edge_cases = [(900, None), (901, ""), (902, "alone"), (903, "echo echo")]
    return frame(spark, titles + edge_cases, "page_id long, title string")


@pytest.mark.parametrize(
    "last_topic", ["sport", "nature"], ids=["two topics", "one topic"]
)
def test_saved_topic_model_handles_unseen_words_and_empty_titles(
    spark, tmp_path, last_topic
):
    rows = [
        (["oak"], "nature"),
        (["elm"], "nature"),
        ([], "nature"),
        (["goal"], last_topic),
    ]
    path = str(tmp_path / "model")
    title_models.train_topic_model(
        frame(spark, rows, "words array<string>, topic string"), path
    )
    titles = frame(spark, [(["goal"],), (["unheard"],), ([],)], "words array<string>")
    expected = {("goal",): last_topic, ("unheard",): "nature", (): "nature"}
    assert collect_by_key(title_models.predict(titles, path)) == expected


def test_popularity_model_fits_single_empty_title(spark, tmp_path):
    train_df = frame(spark, [([], 3)], "words array<string>, in_degree long")
    title_models.train_popularity_model(train_df, str(tmp_path / "model"))
    predictions = title_models.predict(train_df, str(tmp_path / "model"))
    assert collect_tuples(predictions) == [((), 3, pytest.approx(math.log(4)))]


@pytest.mark.usefixtures("as_if_large")
def test_topics_propagate_only_along_links(spark):
    adjacency = [(1, [2, 2, None]), (3, [2, 3]), (4, [1]), (5, [6]), (7, None), (8, [])]
    seed_labels = [(1, "arts"), (4, "sport"), (8, "sport"), (99, "arts")]
    propagated_df = propagate_topics(
        frame(spark, adjacency, "page_links"),
        frame(spark, seed_labels, "page_id long, topic string"),
    )
    assert collect_by_key(propagated_df) == {
        **{page: (True, topic) for page, topic in seed_labels[:3]},
        **dict.fromkeys([2, 3], (False, "arts")),
        **dict.fromkeys([5, 6, 7], (False, None)),
    }


def test_discover_themes_recovers_synthetic_themes(themed_titles):
    themes = discover_themes(themed_titles, Tokenizer(" "), themes=2, leading_words=5)
    top_words = collect_by_key(themes.words)
    assert top_words.pop(0) == ("echo", "alone")
    prefixes = {
        theme: {word[0] for word in words} for theme, words in top_words.items()
    }
    assert sorted(map(sorted, prefixes.values())) == [["a"], ["b"]]
    mixtures = defaultdict(dict)
    for page, theme, weight, _ in collect_tuples(themes.described_mixes()):
        mixtures[page][theme] = weight
    assert mixtures.keys() == {*range(200), 902, 903}
    assert all(
        sum(mixture.values()) == pytest.approx(1) for mixture in mixtures.values()
    )
    assert all(
        prefixes[max(mixtures[i], key=mixtures[i].get)] == {"ab"[i % 2]}
        for i in range(200)
    )


def test_topics_propagate_through_long_chain(spark):
    chain = frame(spark, [(page, [page + 1]) for page in range(60)], "page_links")
    seed_labels = frame(
        spark, [(0, "arts"), (60, "sport")], "page_id long, topic string"
    )
    topics = collect_by_key(propagate_topics(chain, seed_labels).drop("is_training"))
    assert topics == {page: "arts" if page < 30 else "sport" for page in range(61)}
