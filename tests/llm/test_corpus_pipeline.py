"""The corpus pipeline on a small table: each stage acts, and clean documents stay."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline", reason="the pipeline module is not installed")


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up texts; harmless words play the part of abuse.
    rng = random.Random(21)
    word = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
    prose = lambda n: " ".join(word() for _ in range(n))
    toxic = lambda: " ".join(rng.choice(["turnip", "cabbage", "pumpkin", word()]) for _ in range(60))
    passage, item = prose(80), prose(30)
    texts = {i: prose(90) for i in range(200)}
    texts |= {i: toxic() for i in range(200, 260)}
    texts |= {300: f"{prose(40)} {passage} {prose(40)}", 301: f"{prose(40)} {passage} {prose(40)}"}
    brief = prose(20)  # too short for the stage before to cut its copy
    texts |= {400: brief, 401: brief + " end", 500: f"{prose(50)} {item} {prose(50)}", 600: None, 601: ""}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in pipeline.STAGES:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        seen[name] = {r["doc_id"]: r["text"] for r in left.collect()}
        if name != pipeline.STAGES[-1][0]:
            assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    names = [name for name, _ in pipeline.STAGES]
    assert seen[names[0]].keys() == texts.keys() - set(range(200, 260))
    assert passage in seen[names[1]][300] and passage[50:300] not in seen[names[1]][301]
    assert 401 in seen[names[1]] and 401 not in seen[names[2]] and 400 in seen[names[2]]
    assert 500 not in seen[names[3]]
    assert set(range(200)) <= seen[names[3]].keys()
    assert seen[names[4]].keys() <= seen[names[3]].keys()
    assert {r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()} == seen[names[4]].keys()
