"""The whole way from documents to training sequences, on documents made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def run_on(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).toPandas()


def test_junk_and_copies_go_and_all_else_is_packed_whole(spark, tmp_path):
    rng = np.random.default_rng(3)
    words = [a + b for a in "ka lo mi nu re sa to vi".split() for b in "rin tas mel dop gus".split()]
    clean = [" ".join(rng.choice(words, 30)) + "." for _ in range(120)]
    junk = [" ".join(rng.choice(words, 20)) + " $$$ ### @@" for _ in range(120)]
    texts = dict(enumerate(clean + junk))
    copies = {500 + i: clean[7] for i in range(40)}
    near = {600: clean[8].capitalize(), 601: clean[8].replace(" ", "  ", 1)}
    long = {700: " ".join(rng.choice(words, 20_000)) + "."}
    rows = [(i, t, "en", "web", len(t)) for i, t in (texts | copies | near | long).items()]
    pieces = run_on(spark, tmp_path, rows, [(i, int(i < 120), 0) for i in texts])

    kept = set(pieces.doc_id)
    assert kept - {7, 8} - copies.keys() - near.keys() == set(range(120)) - {7, 8} | {700}
    assert len(kept & ({7} | copies.keys())) == 1 and len(kept & ({8} | near.keys())) == 1
    sequences = pieces.groupby("sequence_id").length.sum()
    # Lengths that are powers of two need no padding.
    assert sequences.max() <= 4096 and not (sequences & (sequences - 1)).any()
    # The mix takes a document once or twice, and each time all of its tokens.
    taken = pieces.groupby("doc_id").agg(tokens=("length", "sum"), own=("doc_tokens", "first"))
    assert set(taken.tokens // taken.own) == {1, 2} and not (taken.tokens % taken.own).any()


def test_odd_and_missing_rows(spark, tmp_path):
    odd = [(None, None, None, None, None), (1, "", None, None, 0), (1, "twice the same id", "en", None, 17), (2, None, "en", "web", None)]
    assert set(run_on(spark, tmp_path / "odd", odd, [(None, 1, None), (1, None, 0), (9, 7, 0)]).columns) >= {"doc_id", "sequence_id"}
    assert run_on(spark, tmp_path / "none", [], []).empty
