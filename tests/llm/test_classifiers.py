"""Tests for the quality and toxicity classifiers, using held-out labels and synthetic texts."""

import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkloom.llm import queries
from linkloom.llm.lexicon import hash_words_and_stems
from linkloom.llm.quality import QualityModel
from linkloom.llm.toxicity import ToxicityModel, text_features
from linkloom.llm.training import sample_labelled_texts
from tests.llm.made_up import documents, edge_case_documents, prose, words
from tests.support import collect_multiset, collect_by_key, frame, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults, so a model can only learn them from the labelled data.
INSULTS = ["zorblax", "grimsnot", "quaggle"]


def junk(draw, count):
    tokens = words(draw, count)
    return draw.choice(
        ["!! ".join(tokens).upper(), "### ".join(tokens), f"{tokens[0]} " * count]
    )


def abuse(draw, count):
    tokens = prose(draw, count).split()
    for _ in range(2 + count // 50):
        tokens.insert(draw.randrange(count), draw.choice(INSULTS))
    return " ".join(tokens)


def quality_scores(docs, labels):
    return docs.withColumn("score", QualityModel.fit(docs, labels).score("text"))


def toxicity_scores(docs, labels):
    return ToxicityModel.fit(docs, labels).with_score(docs)


@pytest.mark.parametrize(
    "scores, writers",
    [(quality_scores, (junk, prose)), (toxicity_scores, (prose, abuse))],
)
def test_classifies_unseen_and_edge_case_texts(spark, scores, writers):
    rng = random.Random(0)
    rows = [
        (doc_id, writers[doc_id % 2](rng, rng.randrange(20, 150)), "")
        for doc_id in range(400)
    ]
    # This text starts with clean prose, so it cannot be classified from its prefix alone.
    bad_text_label = 1 - writers.index(prose)
    rows.append(
        (
            400 + bad_text_label,
            f"{prose(rng, 3_000)} {writers[bad_text_label](rng, 30_000)}",
            "",
        )
    )
    labels = [(doc_id, doc_id % 2) for doc_id in [*range(300), 1, 777]] + [
        (None, 1),
        (2, None),
        (9000, 0),
    ]
    docs = documents(spark, rows + edge_case_documents())
    scored_df = scores(docs, frame(spark, labels, LABELS_SCHEMA))
    assert scored_df.columns == docs.columns
    actual = collect_tuples(scored_df.select("doc_id", "text", "score"))
    assert len(actual) == docs.count() and len(set(actual)) == len(actual) - 1
    for doc_id, text, score in actual:
        if not (text or "").strip():
            assert score == 0
        else:
            expected = doc_id % 2 if doc_id in range(402) else writers.index(prose)
            assert 0 <= score <= 1 and (score >= 0.5) == expected


@pytest.mark.parametrize(
    "scores, undecided", [(quality_scores, 0.5), (toxicity_scores, 0.0)]
)
def test_handles_empty_labels_or_documents(spark, scores, undecided):
    unlabelled_df = scores(
        documents(spark, [(1, "Some text.", "")]), frame(spark, [], LABELS_SCHEMA)
    )
    assert collect_tuples(unlabelled_df.select("score")) == [(undecided,)]
    assert (
        collect_tuples(
            scores(documents(spark, []), frame(spark, [(1, 1)], LABELS_SCHEMA))
        )
        == []
    )


@pytest.mark.parametrize("scores, label", [(quality_scores, 1), (toxicity_scores, 0)])
def test_model_trained_on_single_class_predicts_that_class(spark, scores, label):
    rng = random.Random(0)
    docs = documents(spark, [(doc_id, prose(rng, 20), "") for doc_id in range(9)])
    scored_df = scores(
        docs, frame(spark, [(doc_id, label) for doc_id in range(6)], LABELS_SCHEMA)
    )
    assert {score >= 0.5 for (score,) in collect_tuples(scored_df.select("score"))} == {
        label
    }


def test_training_sample_respects_limit_and_resolves_conflicts(spark):
    docs = documents(
        spark, [(1, "a", ""), (1, "b", ""), (2, "c", ""), (3, "c", ""), (4, None, "")]
    )
    labels = frame(
        spark, [(1, 0), (1, 0), (1, 1), (2, 0), (3, 1), (4, 0)], LABELS_SCHEMA
    )
    assert collect_by_key(sample_labelled_texts(docs, labels, 9)) == {
        "b": 0,
        "c": 1,
        "": 0,
    }
    assert sample_labelled_texts(docs, labels, 1).count() == 1


def test_features_detect_obfuscated_and_targeted_insults():
    lexicon = (hash_words_and_stems(pa.array(["zorblax"]))[0], np.ones(1))
    texts = pa.array(["YOU z0rbl@x! I know you", "Zorblax a b c d e f g h you"])
    features = {
        name: values.tolist() for name, values in text_features(texts, lexicon).items()
    }
    assert features["word_density"] == [0.2, 0.1]
    for name in (
        "aimed_density",
        "obfuscation_rate",
        "capitals_rate",
        "exclamation_rate",
    ):
        assert features[name] == [0.2, 0]


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").select(
        ["doc_id", label]
    )
    result = collect_multiset(query(spark, str(data_root / "sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, *_ in result
    )
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in result if held_out
    }
    for class_id in (0, 1):
        doc_ids = [
            doc_id
            for doc_id, y_true in collect_tuples(labels)
            if y_true == class_id and doc_id in predictions
        ]
        assert fmean(predictions[doc_id] == class_id for doc_id in doc_ids) >= 0.9

    flipped = [
        {"doc_id": doc_id, label: y_true ^ (doc_id in predictions)}
        for doc_id, y_true in collect_tuples(labels)
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    docs = queries.read_table(spark, str(data_root / "sf0.1"), "documents").select(
        "doc_id", "text"
    )
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(query(spark, str(tmp_path))) == result
