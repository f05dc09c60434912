"""The quality classifier on invented good and bad texts."""

import random

import numpy as np
import pyarrow as pa

from reelstats.llm import embeddings


def made_text(draw, good):
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(draw.randint(20, 300))]
    if good:
        return " ".join(words) + "."
    return " ".join(w.upper() + "!!" if k % 2 else w + "$$" for k, w in enumerate(words))


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(2)
    rows = [(k, made_text(draw, k % 5 > 0), int(k % 5 > 0)) for k in range(600)]
    odd = [(900, None, 0), (901, "", 1), (902, " \n", None), (None, "no id", 1), (903, "é\x1c語🙂 $", 1), (5, "again", 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    labels = table.where("doc_id % 3 != 0 or doc_id is null").select("doc_id", "quality")
    documents = table.withColumnRenamed("quality", "quality_score")
    model = embeddings.train(documents.select("doc_id", "text"), labels)
    out = {r.doc_id: r for r in embeddings.score_quality(documents, model).collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert all((out[k].quality_score > 0.5) == bool(good) for k, _, good in held)
    assert all(0 <= out[k].quality_score <= 1 for k in (900, 901, 902, 903, None))
    assert out[900].quality_score == out[901].quality_score
    again = embeddings.train(documents.select("doc_id", "text"), labels)
    assert again.shift == model.shift and np.array_equal(again.weights, model.weights)


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = embeddings.train(documents, labels)
    assert embeddings.score_quality(documents, model).first().quality_score == 0.5
    assert embeddings.score_quality(documents.limit(0), model).count() == 0


def test_texts_score_alike_alone_and_in_company():
    random_ = np.random.default_rng(1)
    model = embeddings.QualityModel(random_.normal(size=embeddings.SLOTS).astype(np.float32), 0.1)
    texts = ["one two two", None, "", "a" * 50, "x y " * 400_000, "é語 🙂 ends"]
    together = model.scores(pa.array(texts, pa.string()))
    alone = [model.scores(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(together, alone)
