"""Each stage of the corpus pipeline, and all of them, on made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.small_tables import ODD_TEXTS, sentence

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, _key string, rows int"
BLANK = [key for key, text in ODD_TEXTS.items() if not (text or "").strip()]


def _documents(spark, texts: dict, repeated: int = 0, times: int = 3):
    rows = [(key, text, "en", None, len(text or ""), 1, "x", None) for key, text in texts.items()]
    return spark.createDataFrame(rows + [r for r in rows if r[0] == repeated] * times, DOCUMENTS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    insult = " you blorfhead and zonkish gribnak"  # made up
    texts = ODD_TEXTS | {i: sentence(i, 40) + (insult if i % 5 == 0 else "") for i in range(100, 400)}
    lines = [sentence(1000 + i, 9) for i in range(6)]
    texts |= {501: "\n".join(lines[:4]), 502: "\n".join([lines[5], *lines[1:3], "end"]), 503: "\n".join(lines[1:4])}
    near = sentence(2000, 200)
    texts |= {601: near, 602: near + " more", 603: sentence(2001, 30) + " " + sentence(3000, 25) + " " + sentence(2002, 30)}
    _documents(spark, texts, repeated=601).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(100, 350)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, sentence(3000, 25)), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _stage(spark, folder, number: int, docs=None) -> dict:
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    out = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    if number < 4:
        assert out.columns == docs.columns
    found: dict = {}
    for row in out.collect():
        found.setdefault(row.doc_id, []).append(row)
    return found


def test_toxic_documents_go(spark, folder):
    kept = _stage(spark, folder, 0)
    assert not [i for i in range(100, 400, 5) if i in kept]
    assert len([i for i in range(100, 400) if i in kept]) >= 235 and all(key in kept for key in BLANK)
    assert len(kept[601]) == 4


def test_repeated_lines_are_cut(spark, folder):
    kept = _stage(spark, folder, 1)
    assert 503 not in kept and kept[501][0].text.count("\n") == 3
    assert kept[502][0].text == f"{sentence(1005, 9)}\nend" and kept[502][0].n_chars == len(kept[502][0].text)
    assert {key: kept[key][0].text for key in ODD_TEXTS} == ODD_TEXTS


def test_one_of_near_copies_stays(spark, folder):
    kept = _stage(spark, folder, 2)
    assert len(kept[601]) == 1 and 602 not in kept and all(key in kept for key in BLANK)


def test_documents_with_benchmark_items_go(spark, folder):
    kept = _stage(spark, folder, 3)
    whole = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").distinct().count()
    assert 603 not in kept and len(kept) == whole - 1


@pytest.mark.parametrize("number", range(5))
def test_stages_take_empty_tables(spark, folder, number):
    assert _stage(spark, folder, number, spark.read.parquet(f"{folder}/documents.parquet").where("false")) == {}


def test_the_whole_pipeline(spark, folder):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {100, 503, 602, 603} & set(kept) and {101, 501, 502, 601, None} <= set(kept)
    assert all(not kept[key].ids for key in (1, 2)) and len(kept[101].ids) == len(kept[101].ends) > 40
