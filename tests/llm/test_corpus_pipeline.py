import corpus_pipeline
from tests.llm.rows import ODD, frame


def test_stages_keep_clean_documents(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns) and packed.count() > 50


def test_filtering_stages_on_odd_rows(spark):
    docs = frame(spark, ODD)
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert kept.count() <= (3 if name == "mix sources" else 1) * len(ODD)
        assert stage(spark, docs.limit(0), "").count() == 0


def test_documents_without_languages_are_kept(spark):
    docs = frame(spark, [(i, t, None, "a", 1) for i, t in enumerate(["plain words", "ein Satz", None, "", "12 34"])])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
