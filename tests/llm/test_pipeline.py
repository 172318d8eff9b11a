"""End-to-end tests for the corpus pipeline. The injected documents are synthetic."""

import pandas as pd
import pyarrow.parquet as pq

import corpus_pipeline
from filinghouse.llm.queries import read_table
from filinghouse.scratch import materialize
from tests.llm.texts import read_pandas, add_conflicting_columns


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, small_data, tmp_path
):
    docs = read_pandas(small_data, "documents")
    item = read_pandas(small_data, "benchmark").text[0]
    high_quality = docs.merge(read_pandas(small_data, "labels")).query(
        "quality == 1 and n_chars > 2000"
    )
    # Reverse the word order so the texts still pass the quality filters but are not duplicates.
    clean, base_text = (" ".join(text.split()[::-1]) for text in high_quality.text[:2])
    injected_texts = {
        1001: clean,
        1002: clean.upper().replace(" ", "!! "),
        1003: " ".join(clean.split()[:19]),
        1004: f"{clean}\n",
        1005: f"{base_text} {item}",
        1006: None,
    }
    injected_docs = pd.DataFrame(
        [*injected_texts.items(), (1001, clean)], columns=["doc_id", "text"]
    )
    pd.concat([docs, injected_docs]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    columns = ["score", "predicted", "kept", "fingerprint", "item_id", "ids", "quality"]
    df = input_df = add_conflicting_columns(
        read_table(spark, str(tmp_path), "documents"), *columns
    )

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_id in zip(filters, (1002, 1003, 1004, 1005), strict=True):
        df = materialize(stage(spark, df, small_data))
        remaining_ids = {doc_id for (doc_id,) in df.select("doc_id").collect()}
        assert df.columns == input_df.columns
        assert remaining_ids & {*range(1001, 1006)} == {
            1001,
            *range(dropped_id + 1, 1006),
        }

    encoded = encode(spark, df, small_data).toPandas()
    assert sorted(encoded.doc_id) == sorted(remaining_ids)
    assert 1006 not in remaining_ids and len(remaining_ids) > 0.65 * len(docs)
    assert encoded.lossless.all()


def test_empty_input_produces_empty_output(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty = pq.read_schema(f"{small_data}/{name}.parquet").empty_table()
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
