"""The corpus pipeline from documents to packed sequences, over tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlake.llm.queries import toxicity_scores
from ledgerlake.llm.string_kernel import train

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row int, _doc string, score double"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abdeilmnorstu") for _ in range(draw.randrange(2, 7))) for _ in range(words))


def write(spark, folder, texts: dict[int, str | None], toxic: dict[int, int], lang: str | None) -> str:
    rows = [(i, text, lang, "made", len(text or ""), 7, "own", 0.5) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*toxic.items()], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("lang", ["aa", None])
def test_only_clean_and_different_documents_are_packed(spark, tmp_path, lang):
    """With and without languages to learn from; a made-up insult stands in for a real one."""
    draw = random.Random(6)
    texts: dict[int, str | None] = {i: prose(draw, 40) for i in range(160)}
    texts |= {i: f"{prose(draw, 20)} gruxopit {prose(draw, 20)}" for i in range(160, 220)}
    toxic = {i: int(i >= 160) for i in texts}
    long = prose(draw, 30_000)
    texts |= {300: texts[5], 301: texts[6] + " end", 302: None, 303: "", 304: "12 !", 305: long, 306: long + " end"}
    folder = write(spark, tmp_path, texts, toxic, lang)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {*range(160), 305}

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.limit(0), folder)
        assert none.count() == 0 and (name == "packing" or none.columns == docs.columns)
        if name != "packing":
            kept = stage(spark, docs, folder)
            assert kept.exceptAll(docs).count() == 0 and kept.filter("doc_id < 160").count() == 160


def test_few_labels_still_tell_texts_apart(spark, tmp_path):
    """Six toxic texts; a made-up insult stands in for a real one."""
    draw = random.Random(9)
    toxic = [f"{prose(draw, 30)} gruxopit {prose(draw, 10)}" for _ in range(6)]
    machine = train(toxic, [prose(draw, 40) for _ in range(60)])
    found, clean = (machine.chances([f"{prose(draw, 20)} {word} {prose(draw, 20)}" for _ in range(20)]) for word in ("gruxopit", "amber"))
    assert min(found) > max(clean)
    folder = write(spark, tmp_path, {1: "gruxopit", 2: None, 3: "a"}, {}, None)
    assert {r.predicted for r in toxicity_scores(spark, folder).collect()} == {0}
