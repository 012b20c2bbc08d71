import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import read_sample_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus_folder(folder, sample_dir: str, documents: pa.Table) -> str:
    pq.write_table(documents, folder / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample_dir}/{name}"), folder / name)
    return str(folder)


def test_each_stage_removes_bad_content_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    docs = read_sample_rows(sample_dir, "documents")
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    texts = sorted((row["text"] for row in docs if row["doc_id"] in good_ids), key=len)
    passage = read_sample_rows(sample_dir, "benchmark")[0]["text"]
    # Synthetic cases: no language, low quality, exact and near duplicates, and benchmark leakage.
    injected_texts = {
        -1: None,
        -2: "12 34 56",
        -3: "the " * 400,
        10**6: texts[-1],
        10**6 + 1: f"{texts[-1]} the",
        -4: f"{' '.join(reversed(texts[-60].split(' ')))}\n{passage}",
    }
    rows = (
        docs
        + [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()]
        + docs[:20]
    )
    table = pa.Table.from_pylist(rows).append_column(
        "score", pa.repeat("mine", len(rows))
    )
    data_dir = write_corpus_folder(tmp_path, sample_dir, table)
    out_dir = str(tmp_path / "out")

    mixed = corpus_pipeline.run(spark, data_dir, out_dir).collect()
    outputs = [read_sample_rows(out_dir, name) for name in STAGE_NAMES[:-1]]
    assert all(list(output[0]) == table.column_names for output in outputs)
    identified, filtered, deduped, cleaned = (
        {r["doc_id"]: r for r in output} for output in outputs
    )
    assert not {-1, -2} & identified.keys() and len(identified) > 0.99 * len(docs)
    assert -3 in identified.keys() - filtered.keys() and len(
        good_ids & filtered.keys()
    ) > 0.97 * len(good_ids)
    assert {10**6, 10**6 + 1} <= filtered.keys() - deduped.keys()
    assert len({row["text"] for row in outputs[2]}) == len(outputs[2])
    assert passage in deduped[-4]["text"] and passage[:60] not in cleaned[-4]["text"]
    assert sum(row == deduped[doc_id] for doc_id, row in cleaned.items()) > 0.9 * len(
        deduped
    )
    assert all(
        row.text == cleaned[row.doc_id]["text"] and row.score == "mine" for row in mixed
    )
    word_counts = [
        sum(len(row["text"].split()) for row in corpus)
        for corpus in (mixed, cleaned.values())
    ]
    assert abs(word_counts[0] / word_counts[1] - 1.5) < 0.01 and {
        row["copy"] for row in mixed
    } == {1, 2}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, sample_dir, stage
):
    docs = read_sample_rows(sample_dir, "documents")[:150]
    rows_with_nulls = [docs[i] | {column: None} for i, column in enumerate(docs[0])]
    long_doc = {"doc_id": -1, "text": "\n".join(row["text"] for row in docs) * 3}
    rows = [
        *docs,
        *docs[:5],
        *rows_with_nulls,
        {},
        {"doc_id": -2, "text": ""},
        long_doc,
    ]
    extra_columns = (
        "score size draw label quality fingerprint copies spans rate row a.b".split()
    )
    input_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    input_df = input_df.withColumns(dict.fromkeys(extra_columns, lit("mine")))
    result_df = stage(spark, input_df, sample_dir).drop("copy")
    assert result_df.dtypes == input_df.dtypes
    actual = result_df.collect()
    assert len(actual) > 100 and {
        row[name] for row in actual for name in extra_columns
    } == {"mine"}


def test_empty_corpus_returns_empty_mix(spark, sample_dir, tmp_path):
    empty_table = pq.read_table(f"{sample_dir}/documents.parquet").slice(0, 0)
    mixed_df = corpus_pipeline.run(
        spark, write_corpus_folder(tmp_path, sample_dir, empty_table)
    )
    assert (
        mixed_df.columns == [*empty_table.column_names, "copy"] and mixed_df.isEmpty()
    )
