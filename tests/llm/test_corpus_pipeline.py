"""The corpus pipeline's stages on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from odd_rows import prose


def test_repeated_passages_go_and_clean_documents_stay(spark):
    passage = prose(90, 45)  # long made-up words: as many bytes as 50 common ones
    assert len(passage) < 400
    rows = [(k, prose(k, 80), "en", "web", 0) for k in range(6)]
    rows += [(10 + k, f"{prose(20 + k, 70)} {passage} {prose(40 + k, 70)}", "en", "web", 0) for k in range(3)]
    rows += [(20, None, None, None, None), (21, "", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    middle = " ".join(passage.split()[5:-5])
    for doc_id, text, *_ in rows:
        if 10 <= doc_id < 20:
            # Letters next to the passage may be the same by chance and go with it.
            assert middle not in kept[doc_id] and prose(doc_id + 10, 70)[:-10] in kept[doc_id]
        else:
            assert kept[doc_id] == text


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 200)
    edited = " ".join("edited" if k == 100 else word for k, word in enumerate(base.split()))
    rows = [(5, base), (3, edited), (9, base), (7, prose(2, 200)), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [3, 7, 8]
