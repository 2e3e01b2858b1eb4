import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from accrue.runtime import materialize
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose("passage", 51)
# Made-up words stand in for toxic terms.
TOXIC_DOCS = {
    n: f"{prose(n, 30)} grobnak {prose(-n, 30)} flurg" for n in range(100, 130)
}
CLEAN_DOCS = {n: prose(n, 150) for n in range(60)} | {60: prose("long", 30_000)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} thered",
    202: f"{prose('a', 100)} ({PASSAGE})",
    203: f"[{PASSAGE}] {prose('b', 100)}",
    204: "совсем другой язык",
    205: None,
    206: "",
}


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    rows = [
        (
            doc_id,
            texts[doc_id],
            "en" if doc_id < 200 else None,
            None,
            len(texts[doc_id] or ""),
        )
        for doc_id in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_removes_injected_bad_data_and_packs_clean_documents_intact(
    spark, source_dir, library_tokenizer
):
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, source_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    deduplicated_docs = {
        doc_id: INJECTED_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (202, 203)
    }
    assert {
        doc_id: library_tokenizer.decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    } == CLEAN_DOCS | deduplicated_docs


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, source_dir):
    rows = [
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (None, INJECTED_DOCS[202]),
        (3, INJECTED_DOCS[203]),
        (None, None),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMA
    ).withColumns(
        {name: lit("x") for name in ("score", "row", "kept", "repeats", "length")}
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir))
        assert docs.dtypes == expected_dtypes
    output_rows = docs.orderBy("doc_id").collect()
    assert [row.doc_id for row in output_rows] == [None, 1, 3]
    assert all(
        row.n_chars == len(row.text) and PASSAGE not in row.text for row in output_rows
    )
    assert (
        corpus_pipeline.pack(spark, docs, source_dir).filter("start = 0").count() == 3
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, source_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, spark.createDataFrame([], SCHEMA), source_dir).collect() == []
