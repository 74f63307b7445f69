"""The whole corpus pipeline on texts made up for the test, odd ones included."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_texts_once_and_survives_odd_rows(spark, scratch):
    dice = random.Random(8)
    vocabulary = ["".join(dice.choices("abcdefgilmnorstu", k=dice.randint(2, 8))) for _ in range(2000)]

    def text(good=True):
        return " ".join(word + ("" if good else "$$%") for word in dice.choices(vocabulary, k=80)) + "."

    texts = [text(i % 4 != 0) for i in range(240)]
    rows = [(i, t, "en", "ab"[i % 2], i, "r") for i, t in enumerate(texts)]
    copy = texts[1]
    rows += [(500 + i, copy, "en", "a", 0, None) for i in range(5)]  # exact copies
    rows += [(600, None, None, None, None, None), (601, "", "en", "a", 0, "r"), (1, copy, "en", "b", 1, "r"), (2, text(), "en", None, 1, "r")]
    schema = "doc_id long, text string, lang string, source string, size long, rate string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 4 != 0), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch).select("doc_id").collect()
    kept = {r.doc_id for r in found}
    clean = {i for i in range(240) if i % 4}
    assert len(kept & clean) >= 0.85 * len(clean)
    assert len(kept - clean - set(range(500, 505))) <= 3
    assert len(kept & {1, *range(500, 505)}) <= 1 and not kept & {600, 601}
