"""Lattice probabilities against a sum over all written-out segmentations."""

import base64
import random
from collections import Counter
from itertools import product
from math import exp, isclose, log, log10

import pytest
from pyspark.sql import functions as F

from telemetron.llm import lattice_lm

DOCS = "doc_id long, text string, row string, token string, n string, held boolean"


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    """A small vocabulary file: all bytes, and some syllables with and without a space."""
    pieces = [bytes([b]) for b in range(256)] + [b" " + s for s in SYLLABLES] + SYLLABLES + [b"A b", b"longer than eight"]
    file = tmp_path_factory.mktemp("vocabulary") / "small.tiktoken"
    file.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    return str(file)


SYLLABLES = [b"an", b"th", b"er", b"tion", b"le", b"the", b"rth", "é".encode()]


def segmentations(word, scores):
    text = b" " + word
    for cuts in product([False, True], repeat=len(text) - 1):
        ends = [i for i, cut in enumerate(cuts, 1) if cut] + [len(text)]
        pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in scores for p in pieces):
            yield pieces, exp(sum(scores[p] for p in pieces))


def test_sums_over_all_segmentations(path):
    scores = lattice_lm.vocabulary(path)
    assert b"A b" not in scores and b"longer than eight" not in scores and isclose(sum(map(exp, scores.values())), 1)
    words, lattice = [b"antherth", b"x", b"\0\1a\0\0", "é日".encode(), b"ertionle"], lattice_lm.SubwordLattice(scores)
    found, expected = lattice.probabilities(words), Counter()
    for word in words:
        total = sum(p for _, p in segmentations(word, scores))
        assert isclose(found[word], log(total))
        for pieces, p in segmentations(word, scores):
            for piece in pieces:
                expected[piece] += p / total
    assert all(isclose(n, expected[p], abs_tol=1e-9) for p, n in zip(scores, lattice.expected(words)))


def test_pieces_of_any_length_count(tmp_path):
    pieces = [bytes([b]) for b in b" abcdefghijklmnopqrstuvwxyz"] + [b" international", b"isation", b"internationalisation"]
    file = tmp_path / "long.tiktoken"
    file.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    scores = lattice_lm.vocabulary(str(file))
    assert set(scores) == set(pieces)
    found = lattice_lm.SubwordLattice(scores).probabilities([b"international", b"internationals"])
    for word, p in found.items():
        assert isclose(p, log(sum(p for _, p in segmentations(word, scores))))


def test_base_scores_and_odd_texts(spark, path, monkeypatch):
    monkeypatch.setattr(lattice_lm, "HOT_SHARE", 20)  # so that some words go through the table of counts
    texts = [None, "", " \n", "One one two", "é 日本 ONE\x1cx", "w " * 9000, "z" * 3000, "two", "two"] + ["one two three"] * 9
    rows = [(i, t, "x", "y", "z", i % 4 == 1) for i, t in enumerate(texts)] + [(None, "two", "x", "y", "z", None)] * 2
    split = [(t or "").encode().lower().split() + [b""] for _, t, *_ in rows]
    counts = Counter(w for words, row in zip(split, rows) if not row[-1] for w in words)
    total = counts.total()
    docs = spark.createDataFrame(rows, DOCS)
    found = lattice_lm.score_texts(docs, F.col("held"), path).collect()
    want = sorted((str(row[0]), bool(row[-1]), len(words), sum(w in counts for w in words), total,
                   round(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 6)) for words, row in zip(split, rows))
    assert want == sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found)
    assert all(r.score < 0 for r in found)
    untrained = lattice_lm.score_texts(docs, F.lit(True), path).collect()
    assert all(r.n_known == r.train_tokens == 0 and r.score < 0 for r in untrained)
    assert lattice_lm.score_texts(docs.limit(0), F.col("held"), path).count() == 0


def test_held_out_texts_of_the_language_score_higher(spark, path):
    random.seed(3)
    word = lambda: "".join(random.choices(["an", "th", "er", "tion", "le"], [5, 4, 3, 2, 1], k=random.randint(1, 5)))
    texts = [" ".join(word() for _ in range(60)) for _ in range(80)]
    shuffled = [" ".join("".join(random.sample(w, len(w))) for w in t.split()) for t in texts[60:]]
    rows = [(i, t, "x", "y", "z", i >= 60) for i, t in enumerate(texts + shuffled)]
    score = {r.doc_id: r.score for r in lattice_lm.score_texts(spark.createDataFrame(rows, DOCS), F.col("held"), path).collect()}
    assert all(score[i] > score[i + 20] + 20 for i in range(60, 80))
