"""Models that predict a page's topic or popularity from the ``words`` of its title.

Words are hashed into a fixed number of features, so model size is independent of the vocabulary
and inference needs no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p

from linkloom.folders import publishing
from linkloom.workspace import discard, materialize_with_metrics

FEATURES = 2**18


def _build_hashing_tf() -> HashingTF:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES)


def _constant_transformer(column_sql: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {column_sql} FROM __THIS__")


def _fit_and_save(stages: list, examples: DataFrame, path: str) -> None:
    with publishing(examples.sparkSession, path) as staging_path:
        Pipeline(stages=stages).fit(examples).save(staging_path)


def train_topic_model(examples: DataFrame, path: str, smoothing: float = 0.2) -> None:
    """Fit and save a naive Bayes model on (words, topic) rows that outputs ``predicted_topic``.

    If there are no examples, the model predicts null.
    """
    train_df, count = materialize_with_metrics(
        examples.select("words", "topic"), F.count("*")
    )
    if count:
        label_indexer = StringIndexer(inputCol="topic", outputCol="label").fit(train_df)
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_topic",
            labels=label_indexer.labelsArray[0],
        )
        stages = [_build_hashing_tf(), NaiveBayes(smoothing=smoothing), label_decoder]
        _fit_and_save(stages, label_indexer.transform(train_df), path)
    else:
        _fit_and_save(
            [_constant_transformer("string(NULL) AS predicted_topic")], train_df, path
        )
    discard(train_df)


def train_popularity_model(
    examples: DataFrame, path: str, prior_titles: float = 15.0
) -> None:
    """Fit and save a ridge regression on (words, in_degree) rows that outputs ``predicted_log``.

    The target is ln(1 + in_degree). Regularization treats each word as if it had also been seen in
    ``prior_titles`` average titles, which prevents overfitting on rare words. If there are no
    examples, the model predicts 0.
    """
    labelled = examples.select("words", log1p("in_degree").alias("label"))
    train_df, count = materialize_with_metrics(labelled, F.count("*"))
    if count:
        ridge = LinearRegression(
            predictionCol="predicted_log",
            regParam=prior_titles / count,
            standardization=False,
            maxIter=30,
            tol=1e-3,
        )
        _fit_and_save([_build_hashing_tf(), ridge], train_df, path)
    else:
        _fit_and_save([_constant_transformer("0D AS predicted_log")], train_df, path)
    discard(train_df)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Add a prediction column using the model saved at ``path``. Requires a ``words`` column."""
    predictions = PipelineModel.load(path).transform(df)
    return predictions.select(*df.columns, predictions.columns[-1])
