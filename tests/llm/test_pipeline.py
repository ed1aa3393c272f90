"""Stages of the document pipeline on rows that repeat or lack ids."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_near_duplicates_keep_one_row_of_each_group(spark):
    # Made-up texts.
    river, bread, stars = "the river runs down to the sea", "bread is baked from flour and water", "stars are far away and very old"
    rows = [(None, river), (None, bread), (7, bread), (5, bread), (7, stars), (None, None), (5, bread)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, river), (5, bread), (7, stars), (None, None)], key=str)


TALE = "The ferry leaves the harbour at nine and comes back in the evening. People wait on the pier with bags and bread. "
#: Names that the stages use for columns of their own.
CLASHING = ["key", "row", "id", "kept", "n_words", "n_lines", "failed", "content", "spans", "document", "piece", "start", "length"]


def odd_documents(spark, with_length):
    # Made-up texts; the credential opens nothing.
    secret = TALE + "The old password = abcdefghijkl012345 was written on the door. "
    texts = [TALE + "Gulls cry over the boats. ", secret, secret, None, "", "x", "So " * 5000, secret + "Nobody reads it now. " * 3]
    rows = [(i if i != 2 else None, t, len(t or ""), *CLASHING) for i, t in enumerate(texts)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING))
    return docs if with_length else docs.drop("n_chars")


@pytest.mark.parametrize("with_length", [True, False])
def test_stages_pass_columns_of_any_name_through(spark, with_length):
    docs = odd_documents(spark, with_length)
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_secrets):
        result = stage(spark, docs, "")
        assert result.schema.names == docs.schema.names
        got, before = result.collect(), docs.collect()
        assert all([r[c] for c in CLASHING] == CLASHING for r in got)
        if stage is corpus_pipeline.mask_secrets:
            assert len(got) == len(before)
            assert sum("[SECRET]" in (r.text or "") for r in got) == 3 and not any("abcdefghijkl" in (r.text or "") for r in got)
            assert not with_length or all(r.n_chars == len(r.text) for r in got if r.text)
        else:
            assert 0 < len(got) < len(before) and set(got) <= set(before)
        assert stage(spark, docs.filter("false"), "").count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.pack_sequences(spark, docs.filter("false"), "").count() == 0


def test_a_run_over_a_folder(spark, scratch):
    odd_documents(spark, True).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0
