from tests.llm.conftest import SCHEMA, prose

import corpus_pipeline
from telemetra.llm.common import stored


def test_stages_keep_columns_and_rows_of_clean_documents(spark, data_root, tokenizer_dir):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns, texts = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, None), name)
        assert docs.columns == columns
        assert 0.5 * texts < docs.count() <= texts
    packed = corpus_pipeline.pack(spark, docs, None)
    assert packed.filter("start = 0").count() == docs.count()


def test_different_texts_without_an_id_or_with_the_same_id_all_stay(spark):
    texts = [" ".join(prose(i, 50)) for i in range(8)]
    ids = [None, None, None, 7, 7, 8, None, 9]
    rows = [(i, t, None, None, None, None) for i, t in zip(ids, texts, strict=True)]
    copies = [(None, texts[0], None, None, None, None), (3, texts[1], None, None, None, None), (7, texts[3], None, None, None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows + copies, SCHEMA), None).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert {r["text"]: r["doc_id"] for r in kept}[texts[1]] == 3


def test_stages_leave_columns_named_like_their_own_alone(spark):
    names = ["score", "_id", "id_", "v1_", "v2_", "given", "rows", "_group", "label", "kept", "distance", "lang_pred", "n_words", "m_0", "row", "template"]
    rows = [(i, " ".join(prose(i, 60)), "en", "a", *[f"{i} {n}" for n in names]) for i in range(30)]
    schema = ", ".join(f"`{c}` {t}" for c, t in [("doc_id", "long"), *[(n, "string") for n in ("text", "lang", "source", *names)]])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(rows, schema)
        kept = [tuple(r) for r in stage(spark, docs, None).collect()]
        assert len(kept) > 20 and set(kept) <= set(rows), name
        # None of the stages fails on an empty table.
        assert stage(spark, docs.limit(0), None).count() == 0
