from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import read_table_rows, add_conflicting_columns
from tests.support import data_dir


def write_inputs(input_dir, docs, labels):
    for name, rows in (("documents", docs), ("labels", labels)):
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_dir / f"{name}.parquet"
        )


def test_stages_consume_previous_output_and_rerun_resumes(spark, tmp_path):
    docs = read_table_rows("documents", "sf0.001")
    labels = read_table_rows("labels", "sf0.001")
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    english_text = next(
        d["text"]
        for d in docs
        if d["doc_id"] in clean_ids and d["lang"] == "en" and d["n_chars"] > 2000
    )
    words = english_text.split()
    # The insults and the token are synthetic test data.
    injected_docs = {
        1001: "12 34 !!",
        1002: None,
        1003: " ".join(words[::3]) + ". You stupid idiot. You worthless moron. Scum.",
        1004: " ".join(words[::-1]),
        1005: " ".join(words[:0:-1]),
        1006: " ".join(words[::2]) + ' token = "9f8a3c51d7e2b6044c1fa0d93b7e5a62"',
    }
    write_inputs(
        tmp_path,
        docs + [{"doc_id": k, "text": text} for k, text in injected_docs.items()],
        labels,
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_ids = [set(output["doc_id"].to_pylist()) for output in stage_outputs]
    assert all(output.column_names == list(docs[0]) for output in stage_outputs)
    assert (
        stage_ids[0]
        >= stage_ids[1]
        >= stage_ids[2]
        == stage_ids[3]
        == {row.doc_id for row in packed_df.collect()}
    )
    assert [sorted(ids & injected_docs.keys()) for ids in stage_ids[:3]] == [
        [1003, 1004, 1005, 1006],
        [1004, 1005, 1006],
        [1004, 1006],
    ]
    assert len(clean_ids - stage_ids[1]) <= 1
    (redacted,) = [row for row in stage_outputs[3].to_pylist() if row["doc_id"] == 1006]
    assert redacted["text"].endswith('"[SECRET]"') and redacted["n_chars"] == len(
        redacted["text"]
    )

    output_files = sorted((tmp_path / "out").rglob("*.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        == packed_df.count()
    )
    assert sorted((tmp_path / "out").rglob("*.parquet")) == output_files
    write_inputs(tmp_path, docs, labels)
    with pytest.raises(ValueError, match="other .*documents"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("name", "counts"),
    [
        ("language_id", [0, 0, 1, 2, 1, 1]),
        ("toxicity", [1, 1, 1, 2, 1, 1]),
        ("near_duplicates", [1, 1, 1, 1, 0, 1]),
        ("secret_scan", [1, 1, 1, 2, 1, 1]),
        ("packing", [1, 1, 1, 2, 1, 1]),
    ],
)
def test_stage_handles_null_empty_long_duplicate_and_tied_rows(
    spark, tmp_path, name, counts
):
    docs = read_table_rows("documents", "sf0.001")
    labels = read_table_rows("labels", "sf0.001")
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    words = max((d["text"] for d in docs if d["doc_id"] in clean_ids), key=len).split()
    duplicate_text = " ".join(words[::-2])
    long_text = " ".join(words[::3] * 300)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, long_text),
        *((doc_id, duplicate_text) for doc_id in (-5, -5, -4, None)),
    ]
    write_inputs(
        tmp_path, docs + [{"doc_id": k, "text": text} for k, text in edge_cases], labels
    )
    input_df = add_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert (
            result_df.columns == input_df.columns
            and result_df.filter("doc_id = -3").first().text == long_text
        )
    row_counts = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    assert [row_counts[doc_id] for doc_id in (-1, -2, -3, -5, -4, None)] == counts


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
