"""Every stage of the corpus pipeline on rows it should drop, change or leave alone."""

from __future__ import annotations

import corpus_pipeline
from costsieve.llm.frames import land

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PROSE = "the quick harbour keeps its old stone bridges and the people walk over them every day to reach the market "


def rows(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}", None if t is None else len(t)) for k, t in enumerate(texts)], COLUMNS)


def test_each_stage_keeps_clean_documents_and_its_decisions_take_effect(spark):
    words = PROSE.split()
    long = [" ".join(words[(k * 7 + j * j) % len(words)] + str((k * j) % 9) for j in range(150)) for k in range(4)]
    # The credential is made up for this test.
    secret = "My notes on the market. password = Zx81kQp02LmVt7 and more notes follow here."
    texts = [long[0], long[0] + " ", None, "", "12345 !!", long[1], long[1].replace(" ", "  "), long[2], long[2] + " indeed", secret, long[3]]
    docs, seen = rows(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        result = land(stage(spark, docs, ""), "stage")
        if name != "packing":
            assert result.columns == docs.columns
        seen[name] = {r.doc_id: r for r in result.collect()}
        docs = result
    assert set(seen["language"]) == {0, 1, 5, 6, 7, 8, 9, 10}
    assert set(seen["exact copies"]) == {1, 6, 7, 8, 9, 10}  # of equal texts the longest
    assert set(seen["near copies"]) == {1, 6, 7, 9, 10}
    cleaned = seen["secrets"]
    assert "Zx81kQp02LmVt7" not in cleaned[9].text and cleaned[9].text.endswith("and more notes follow here.")
    assert cleaned[9].n_chars == len(cleaned[9].text) and cleaned[10].text == long[3]
    assert set(seen["packing"]) == set(cleaned)


def test_stages_take_an_empty_table(spark):
    docs = rows(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = land(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
