"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, struct, when, xxhash64

from linkloom.llm.batches import Words, from_matrix, map_texts
from linkloom.llm.lexicon import (
    Lexicon,
    is_obfuscated,
    learn_lexicons,
    lookup_strengths,
    hash_words_and_stems,
)
from linkloom.llm.training import sample_labelled_texts
from linkloom.operators.reshaping import union_by_name
from linkloom.workspace import discard, materialize, materialize_with_metrics

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch euer
    tu toi ton vous votre
    tú usted ustedes vosotros
""".split()
_PROXIMITY_WINDOW = 4
_STRONG_TERM_THRESHOLD = 0.6
_NUM_FOLDS = 4
# Calibration is a step function. Blending in the raw score at this weight breaks ties within a step.
_TIE_BREAK = 0.01


def _is_near_marked_word(words: Words, is_marked: np.ndarray) -> np.ndarray:
    """Flag the words within ``_PROXIMITY_WINDOW`` positions of a marked word in the same text."""
    marked_idx = np.flatnonzero(is_marked)[:, None]
    window_idx = (
        marked_idx + np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1)
    ).clip(0, len(is_marked) - 1)
    is_near = np.zeros(len(is_marked), bool)
    is_near[window_idx[words.owners[window_idx] == words.owners[marked_idx]]] = True
    return is_near


def text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Extract each text's features, keyed by name. Densities and rates are per word."""
    words = Words.of(texts)
    stripped_vocab = words.bare_vocabulary()

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return np.asarray(vocab_values)[words.codes]

    def compute_rate(values: np.ndarray) -> np.ndarray:
        return words.totals(values) / np.maximum(words.lengths, 1)

    word_strength, stem_strength = lookup_strengths(
        lexicon, hash_words_and_stems(stripped_vocab)
    )[:, words.codes]
    term_strength = np.maximum(word_strength, stem_strength)
    is_second_person = expand_to_words(
        pc.is_in(
            pc.utf8_lower(stripped_vocab), pa.array(_SECOND_PERSON, stripped_vocab.type)
        )
    )
    word_lengths = pc.utf8_length(stripped_vocab)
    punctuation_counts = pc.subtract(pc.utf8_length(words.vocabulary), word_lengths)
    return {
        "word_count": words.lengths,
        "word_density": compute_rate(word_strength**2),
        "stem_density": compute_rate(stem_strength**2),
        "strong_word_density": compute_rate(word_strength >= _STRONG_TERM_THRESHOLD),
        "strong_term_density": compute_rate(term_strength >= _STRONG_TERM_THRESHOLD),
        # Spurious matches grow with text length, and their noise grows with its square root.
        "evidence": words.totals(term_strength**2) / np.sqrt(words.lengths + 100),
        "second_person_rate": compute_rate(is_second_person),
        "aimed_density": compute_rate(
            term_strength * _is_near_marked_word(words, is_second_person)
        ),
        "capitals_rate": compute_rate(
            expand_to_words(
                pc.and_(pc.utf8_is_upper(stripped_vocab), pc.greater(word_lengths, 1))
            )
        ),
        "punctuation_rate": compute_rate(expand_to_words(punctuation_counts)),
        "exclamation_rate": compute_rate(
            expand_to_words(pc.ends_with(words.vocabulary, "!"))
        ),
        "obfuscation_rate": compute_rate(
            expand_to_words(is_obfuscated(stripped_vocab))
        ),
    }


def _feature_column(
    text: Column | str, lexicons: Broadcast, lexicon_idx: int
) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        columns = text_features(texts, lexicons.value[lexicon_idx]).values()
        return from_matrix(np.column_stack(list(columns)))

    return map_texts(extract_features, text, "array<double>")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("values"))


def _with_tree_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    scored = gbt_model.transform(_with_feature_vector(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("tree_score")
    )


def _fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from GBT scores to probabilities, on rows held out from GBT training."""
    # A few synthetic y = x points regularize the fit towards the identity where data is sparse.
    identity_prior = scored.sparkSession.range(21, numPartitions=1).selectExpr(
        "id / 20", "id / 20"
    )
    calibration_df = scored.select("tree_score", "label").union(identity_prior)
    return IsotonicRegression(featuresCol="tree_score", predictionCol="calibrated").fit(
        calibration_df
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast lexicons, a GBT model and its calibrator. Create one with ``fit``."""

    lexicons: Broadcast
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        tree_count: int = 16,
    ) -> "ToxicityModel":
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic.

        Uses at most ``max_examples`` texts, selected by ``sample_labelled_texts`` and split into
        four folds. Features use out-of-fold lexicons to avoid target leakage, so they behave as
        they will on unseen texts. Three folds train the trees and one is used for calibration.
        """
        keyed = sample_labelled_texts(docs, labels, max_examples).withColumn(
            "key", xxhash64("text")
        )
        sample = materialize(keyed.withColumn("fold", pmod("key", lit(_NUM_FOLDS))))
        lexicons = docs.sparkSession.sparkContext.broadcast(
            learn_lexicons(sample, _NUM_FOLDS)
        )
        folds = [
            sample.where(col("fold") == fold).select(
                "key",
                "fold",
                "label",
                _feature_column("text", lexicons, fold).alias("values"),
            )
            for fold in range(_NUM_FOLDS)
        ]
        # Sort so that the trained model does not depend on the input partitioning.
        sorted_examples = union_by_name(folds).orderBy("key").limit(max_examples)
        examples, num_train_rows = materialize_with_metrics(
            sorted_examples, count_if(col("fold") > 0)
        )
        gbt_model = calibrator = None
        if num_train_rows:
            classifier = GBTClassifier(
                maxIter=tree_count,
                maxDepth=3,
                maxBins=256,
                stepSize=0.3,
                minInstancesPerNode=3,
                featureSubsetStrategy="0.5",
                seed=0,
            )
            gbt_model = classifier.fit(_with_feature_vector(examples.where("fold > 0")))
            calibrator = _fit_calibrator(
                _with_tree_score(examples.where("fold = 0"), gbt_model)
            )
        discard(sample, examples)
        return cls(lexicons, gbt_model, calibrator)

    def with_score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the full ``text`` is toxic.

        Null texts and texts without words score 0, as do all texts if there was no training data.
        Identical texts get identical scores. Requires no shuffle.
        """
        doc_with_score = col("doc").withField(output_col, col("score")).alias("doc")
        return self._scored(docs).select(doc_with_score).select("doc.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
        return self._scored(docs).where(col("score") < threshold).select("doc.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        features = _feature_column("text", self.lexicons, _NUM_FOLDS).alias("values")
        features_df = docs.select(struct("*").alias("doc"), features)
        if self.trees is None:
            return features_df.select("doc", lit(0.0).alias("score"))
        calibrated = self.calibration.transform(
            _with_tree_score(features_df, self.trees)
        )
        blended_score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * col(
            "tree_score"
        )
        has_words = col("values")[0] > 0
        return calibrated.select(
            "doc", when(has_words, blended_score).otherwise(0.0).alias("score")
        )
