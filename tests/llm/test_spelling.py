"""Spelling variants against plain edits of every word."""

import random
import re
from collections import Counter

import pytest

from telemetron.llm import spelling

DOCS = "doc_id long, text string, word string, n string, near string, root string"


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + a + word[i:] for a in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + a + word[i + 1 :] for a in letters)


def variants(texts, least=5, times=5):
    lowered = ((t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zA-ZÀ-ÿ]+", t) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= least}
    letters, form, found = {c for w in counts for c in w}, {}, {}
    for w, n in counts.items():
        near = {v for v in edits(w, letters) if v in counts and v != w}
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
        found[w] = n, len(near)
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, *found[w], counts.get(form[w]))
    return found


@pytest.mark.parametrize("bucket", [4096, 5])
def test_variants_match_plain_edits(spark, monkeypatch, bucket):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)  # the small one divides buckets into parts
    random.seed(4)
    base = ["".join(random.choices("abcdé", k=random.randint(6, 9))) for _ in range(12)] + ["z" * 300, "ß" * 6, "Àaaaaa"]
    words = [w for b in base for w in [b] * 150 + [v for v in random.sample(sorted(set(edits(b, "abé"))), 6) for _ in range(
        random.choice([4, 5, 6, 25]))]]
    chain = ["stone" + "s" * k for k in range(1, 9) for _ in range(5 * 3 ** k // 2)]
    words += ["chainx"] * 5 + ["chainxy"] * 25 + ["chainxyz"] * 125 + ["chainxyzz"] * 625 + chain
    random.shuffle(words)
    texts = [None, "", "12 -", "short", *(" ".join(words[i::40]) for i in range(40)), "TWICED, twiced; " * 3]
    rows = [(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, DOCS))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == variants(texts)
    assert variants(texts)["chainx"][:2] == ("chainxy", "chainxyzz")


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, None, "", "", "", "")], DOCS)).count() == 0
