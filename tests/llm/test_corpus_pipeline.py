"""End-to-end tests for the corpus pipeline. The email address in the test documents is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortwise.llm.tables import read_corpus_table, stored
from tests.llm.corpus import collect_by_id, generate_text

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
        "score": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(output_dir, **tables) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_each_stage_processes_previous_stage_output(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    benchmark_text = generate_text(500, 12)
    texts = {doc_id: generate_text(doc_id, 80, vocabulary=900) for doc_id in range(40)}
    texts |= {
        doc_id: generate_text(doc_id, 80, vocabulary=900).replace(" ", "z ")
        for doc_id in range(40, 50)
    }
    texts |= {doc_id: "$$$ " * doc_id for doc_id in range(50, 70)}
    texts |= {doc_id: None if doc_id % 2 else "" for doc_id in range(70, 90)}
    texts |= {
        100: texts[1],
        101: f"{texts[2]} more",
        102: f"{generate_text(102, 70)} {benchmark_text}",
    }
    texts |= {103: f"{generate_text(103, 80, vocabulary=900)} nobody@mail.example"}
    rows = [
        (doc_id, text, "de" if 40 <= doc_id < 50 else "en", None, "own")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(not 50 <= doc_id < 70)) for doc_id in range(90)]
    corpus_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[3]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(SCHEMAS["documents"])
        docs = stored(stage(spark, docs, corpus_dir))
        stage_outputs[name] = docs

    def collect_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in stage_outputs[stage_name].collect())

    clean_ids = [*range(50), *range(70, 90)]
    assert collect_ids("quality") == sorted([*clean_ids, 3, 100, 101, 102, 103])
    assert collect_ids("near_dedup") == [*clean_ids, 102, 103]
    assert collect_ids("decontamination") == collect_ids("pii") == [*clean_ids, 103]
    redacted = collect_by_id(stage_outputs["pii"])
    assert redacted[103].text.endswith(" [EMAIL]") and redacted[103].n_chars == len(
        redacted[103].text
    )
    assert all(redacted[doc_id].text == texts[doc_id] for doc_id in clean_ids)
    german_ids = [doc_id for doc_id in collect_ids("mixing") if 40 <= doc_id < 50]
    assert 0.25 < len(german_ids) / len(collect_ids("mixing")) < 0.42 and not set(
        collect_ids("mixing")
    ) & set(range(70, 90))


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    mixture = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert mixture.isEmpty() and mixture.columns == [
        *SCHEMAS["documents"],
        "copy_number",
    ]
