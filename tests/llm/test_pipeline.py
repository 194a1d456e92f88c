"""The whole pipeline on a small corpus; the secret in it is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from claimlens.llm import pieces


def test_pipeline(spark, tmp_path):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)) + "."

    texts = [prose(60) for _ in range(150)]
    texts += [texts[0]] * 40 + ["$$$ WIN %%% NOW!!! " * 12 + prose(2) for _ in range(60)] + [prose(40) + " password=abcdefgh12345"]
    rows = [(i, t, "en", f"src{i % 4}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(not 190 <= i < 250), 0) for i in range(251)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert kept <= {*range(150), 250} and len(kept) > 100
    back = pieces.decode_ids(out, pieces.default_vocabulary(), ["doc_id"]).collect()
    assert all(r.text == texts[r.doc_id].replace("password=abcdefgh12345", "[SECRET]") for r in back)
