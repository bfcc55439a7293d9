"""End-to-end pipeline tests on a synthetic corpus with one injected defect per stage."""

import numpy as np
import pytest

import corpus_pipeline
from routeledger.llm.jobs import PACKING_TOKENIZER
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose("benchmark item", 30)
CLEAN_DOCUMENTS = {i: prose(i, 60 + i) for i in range(100, 200)}


@pytest.fixture
def input_folder(spark, tmp_path):
    def write_inputs(docs):
        labels = [(i, 1, 0) for i in [*range(100, 160), None, 100]] + [
            (161, None, None)
        ]
        tables = {
            "documents": docs,
            "labels": spark.createDataFrame(
                labels, "doc_id long, quality int, toxic int"
            ),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_ITEM)], "item_id long, text string"
            ),
        }
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_inputs


def test_packed_output_reflects_every_stage(spark, input_folder, library_ids):
    defective_docs = {
        1: prose(1).upper().replace(" ", "!!! "),
        2: prose(2).upper().replace(" ", "!!! "),
        201: CLEAN_DOCUMENTS[150].replace(" ", "  "),
        202: f"{prose(202)} {BENCHMARK_ITEM}",
        # Dummy password, not a real credential.
        203: f"{prose(203)} password=made-up-value",
    }
    input_dir = input_folder(
        documents(spark, (CLEAN_DOCUMENTS | defective_docs).items())
    )
    packed = {}
    for piece in (
        corpus_pipeline.run(spark, input_dir).orderBy("doc_id", "start").collect()
    ):
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = CLEAN_DOCUMENTS | {203: f"{prose(203)} password=[REDACTED]"}
    assert packed == {
        i: [*library_ids(PACKING_TOKENIZER, text), 2] for i, text in expected.items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_cases_and_empty_input(spark, input_folder, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    input_dir = input_folder(docs)
    *filtered, pieces = (
        stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert [result.count() for result in filtered] == (
        [11, 7, 11, 11] if rows else [0] * 4
    )
    assert pieces.filter("start = 0").count() == len(rows)
