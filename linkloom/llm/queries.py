"""Queries that run the operators with production settings on a directory of Parquet tables."""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, regexp_extract
from tokenizers import Tokenizer

from linkloom.llm.embedding_dedup import find_near_duplicate_vectors
from linkloom.llm.lm_scoring import cross_entropy_difference
from linkloom.llm.minhash_dedup import MinHashSettings, find_near_duplicate_groups
from linkloom.llm.mixing import Mixture, cyclic_weights
from linkloom.llm.packing import pack_documents
from linkloom.llm.quality import QualityModel
from linkloom.llm.search import quantize, search_within
from linkloom.llm.toxicity import ToxicityModel
from linkloom.llm.training import is_held_out
from linkloom.llm.url_filter import Rule, classify_urls
from linkloom.operators.skew import skew_join
from linkloom.workspace import materialize_with_metrics

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# (num_folds, holdout_fold) for each classifier. These labels are reserved for evaluation.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)
_TOKENIZER_FILE = "byte_bpe_50k.json"
_EOS_TOKEN_ID = 2
_MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which must have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(*holdout))
    return labels.select("doc_id", col(label_col).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with a 150% word budget, cyclic source weights 3, 1, 2 and at most two epochs each."""
    return Mixture.plan(
        docs, cyclic_weights(docs, (3, 1, 2)), budget_ratio=1.5, max_epochs=2
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    packed = pack_documents(
        docs, Tokenizer.from_file(path), _EOS_TOKEN_ID, capacity=1024
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "token_ids"
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked.

    A page whose path ends in the id of a labelled document inherits that document's quality label.
    """
    url_doc_id = regexp_extract("url", r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|\z)", 1)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", url_doc_id.try_cast("long").alias("doc_id")
    )
    labels = read_table(spark, data_dir, "labels").dropna(subset="doc_id")
    quality_by_doc = labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    labelled_pages = skew_join(pages, quality_by_doc, "doc_id", "left")
    return classify_urls(labelled_pages, col("quality") < 0.5, URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    return build_training_mixture(read_table(spark, data_dir, "documents")).report()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed training sequences."""
    return build_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of near-duplicate embeddings, connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of near-duplicate documents, connected by 85% similarity of five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHashSettings(threshold=0.85))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    score = train_quality_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select("doc_id", score)
    return _select_predictions(scored, is_held_out(*QUALITY_HOLDOUT))


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by quantized inner product for embeddings with ids divisible by 20."""
    corpus = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return search_within(corpus, col("id") % 20 == 0, k=20).withColumnRenamed(
        "id", "vec_id"
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the full corpus."""
    positives = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND doc_id IS NOT NULL"
    )
    target_ids, count = materialize_with_metrics(
        positives.selectExpr("doc_id", "true AS is_good").distinct(), F.count("*")
    )
    if count <= _MAX_BROADCAST_IDS:
        target_ids = broadcast(target_ids)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        skew_join(docs, target_ids, "doc_id", "left"), col("is_good")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_model(spark, data_dir).with_score(docs)
    return _select_predictions(scored, is_held_out(*TOXICITY_HOLDOUT))
