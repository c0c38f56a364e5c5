"""Every stage of the corpus pipeline on odd rows: nulls, repeats, no rows, and columns named like an operator's own."""

import random

import pytest

import corpus_pipeline

NAMES = "doc_id long, text string, lang string, source string, n_chars long, items string, n_words string, spans string, kept string, n_private string, runs string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    from courtline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    draw = random.Random(6)
    prose = lambda n: " ".join("".join(draw.choices(["ba", "ke", "lo", "mi", "tu"], k=draw.randint(1, 3))) for _ in range(n))
    passage = prose(30)
    texts = [prose(200) for _ in range(40)] + [prose(60) + " " + passage + " " + prose(60), "Write to ann@mail.example now. " + prose(80), None, "", " \n "]
    texts += [texts[0], texts[1] + " more"]
    rows = [(i, t, None if i % 7 == 0 else "a", "s", len(t or ""), *["mine"] * 6) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[3], (None, texts[5], None, None, None, *[None] * 6)], NAMES).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 9 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_the_tables_own_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        rows = found[name] = out.collect()
        assert out.dtypes == docs.dtypes, name
        assert {r.items for r in rows if r.doc_id is not None} == {"mine"} == {r.kept for r in rows if r.doc_id is not None} == {r.n_private for r in rows if r.doc_id is not None}
        assert stage(spark, docs.limit(0), folder).count() == 0
    text = lambda name: {r.doc_id: r.text for r in found[name]}
    assert {r.doc_id for r in found["similar texts"]} == ids - {45, 46} and len(found["similar texts"]) == len(ids) - 2 + 1
    assert len(found["benchmark passages"]) == len(found["private data"]) == docs.count()
    before = {r.doc_id: r.text for r in docs.collect()}
    assert len(text("benchmark passages")[40].split()) == 120 and text("benchmark passages")[0] == before[0]
    assert "ann@mail.example" not in text("private data")[41] and text("private data")[2] == before[2]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found["private data"])


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not {r.doc_id for r in rows} & {42, 43, 44, 45, 46} and all("ann@mail" not in r.text for r in rows)
