"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory with the labelled documents used to train the classifiers. All
stages but the last preserve the input schema, including extra columns. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm import queries
from linkloom.llm.minhash_dedup import drop_near_duplicates
from linkloom.workspace import discard, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5, which includes null and empty texts."""
    return docs.where(queries.train_quality_model(spark, sf_dir).score("text") >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group (80% 5-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so every source, including null, meets its target weight."""
    return queries.build_training_mixture(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its chunks into 1,024-token sequences."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared workspace."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous)
    return docs
