"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq

import corpus_pipeline
from linkloom.llm.queries import SCHEMAS
from linkloom.workspace import materialize
from tests.llm.made_up import documents
from tests.support import to_arrow_table, collect_tuples


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, sample_rows
):
    rows = sample_rows("documents", "doc_id", "text", "source")
    labels = sample_rows("labels", "doc_id", "quality", "toxic")
    low_quality_ids, toxic_ids, clean_ids = (
        {doc_id for doc_id, *flags in labels if flags == category}
        for category in ([0, 0], [1, 1], [1, 0])
    )
    texts = [
        text for doc_id, text, _ in rows if doc_id in clean_ids and len(text) > 3_000
    ]
    duplicates = [
        (5001, texts[0], "x"),
        (5002, texts[1] + " The end.", None),
        (None, texts[2], "x"),
    ]
    edge_cases = [
        (5003, None, None),
        (5004, "", "x"),
        *[(5005, "\n".join(texts), None)] * 2,
    ]
    docs = input_docs = documents(spark, rows + duplicates + edge_cases)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage[name] = count_doc_ids(docs)

    assert not ids_by_stage["quality"].keys() & {*low_quality_ids, 5003, 5004}
    assert fmean(doc_id in ids_by_stage["toxicity"] for doc_id in toxic_ids) < 0.15
    assert fmean(doc_id in ids_by_stage["toxicity"] for doc_id in clean_ids) > 0.97
    assert (
        ids_by_stage["near_dedup"] < ids_by_stage["toxicity"] < ids_by_stage["quality"]
    )
    assert ids_by_stage["toxicity"].keys() - ids_by_stage["near_dedup"].keys() >= {
        5001,
        5002,
        None,
    }
    assert (ids_by_stage["toxicity"][5005], ids_by_stage["near_dedup"][5005]) == (2, 1)
    assert ids_by_stage["mixing"].keys() <= ids_by_stage["near_dedup"].keys()
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    packed = corpus_pipeline.pack(spark, docs, sample_dir)
    assert count_doc_ids(packed.where("piece = 0")) == ids_by_stage["mixing"]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(to_arrow_table([], SCHEMAS[name]), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
