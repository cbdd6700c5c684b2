"""Stages of the corpus pipeline on rows with null and repeated ids."""

import corpus_pipeline


def test_filters_decide_on_rows_not_on_ids(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")  # made-up texts
    near = one + " more"

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)

    rows = [(None, "short", "en"), (1, "short", "en"), (1, one, "en"), (None, two, "en"), (2, three, None), (2, three, None)]
    assert left(corpus_pipeline.good_quality, rows) == sorted([(1, one), (None, two), (2, three), (2, three)], key=str)
    rows = [(None, one, "en"), (7, one, "en"), (3, one, "en"), (3, one, "de"), (3, two, "en"), (None, three, "en"), (None, three, "en")]
    assert left(corpus_pipeline.exact_copies_dropped, rows) == sorted([(3, one), (3, two), (None, three)], key=str)
    rows = [(None, one, "en"), (7, near, "en"), (3, one, "en"), (3, near, "en"), (7, two, "en"), (None, three, "en")]
    kept = left(corpus_pipeline.near_copies_dropped, rows)
    assert len(kept) == 3 and {(7, two), (None, three)} < set(kept) and {i for i, t in kept if t in (one, near)} == {3}
