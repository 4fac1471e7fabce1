"""The filter audit against a version that applies every order of the filters to plain lists."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from telemetron.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, failed string, n string, before string"
LABELS = "doc_id long, quality int, toxic int, text string"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_one_pass_counts(monkeypatch, block):
    monkeypatch.setattr(filter_audit, "_BLOCK", block)
    random.seed(1)
    for _ in range(100):
        texts = ["".join(random.choices("ab cA\n#é日\x1c\x85 ", k=random.choice([0, 1, 5, 40, 900])))
                 for _ in range(random.randint(1, 8))] + ["x" * 9000 + " " + "x" * 9000]
        data = [t.encode() for t in texts]
        found = filter_audit.text_counts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        assert found.T.tolist() == list(map(counts, texts))


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "_word_hashes", lambda data, first, end: np.zeros(len(first), np.int64))
    text = "one two one three two " + "a" * 30 + "b " + "a" * 30 + "c"
    data = np.frombuffer(text.encode(), np.uint8)
    assert filter_audit.text_counts(data, np.array([0, len(data)]))[:2, 0].tolist() == [7, 5]


def test_every_order_of_the_filters(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "", " ", "ONE TWO", "a#b", *("%s %s" % (" ".join(random.choices(words[:k], k=n)), end)
             for k, n, end in [(400, 120, ""), (90, 120, "$"), (9, 30, "*"), (400, 101, "A" * 99), (400, 5000, "")] * 3)]
    texts += texts[6:9]
    rows = [(i, t, [None, "", "en", "fr"][i % 4]) for i, t in enumerate(texts)] + [(None, "a#b", "en"), (3, " ", "fr"), (3, " ", "fr")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, len(texts), 2)] + [(6, 1, False), (6, None, None)]
    known = {i: (any(q == 1 for j, q, _ in labels if j == i), any(t for j, _, t in labels if j == i)) for i, *_ in labels}
    want, total = {}, Counter()
    for order in permutations("ABCDE"):
        for doc_id, text, lang in rows:
            text, part = text or "", lang or ""
            n_words, distinct, capitals, size, symbols = counts(text)
            fails = {"A": n_words < 100, "B": 100 * distinct < 80 * n_words, "C": 100 * capitals > 10 * size, "D": symbols > 0,
                     "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
            good, toxic = known.get(doc_id, (False, False))
            gone = False
            for step, name in enumerate(order, 1):
                cell = want.setdefault((part, "".join(order), step), Counter())
                removed = fails[name] and not gone
                cell.update(kept=not fails[name] and not gone, removed=removed, redundant=fails[name] and gone,
                            unique_fails=fails[name] and sum(fails.values()) == 1, good_lost=removed and good, toxic_lost=removed and toxic)
                total[part, name] += removed
                gone = gone or fails[name]
    docs = spark.createDataFrame([(*r, "x", "y", "z", "u") for r in rows], DOCS)
    marks = spark.createDataFrame([(i, q, None if t is None else int(t), "x") for i, q, t in labels], LABELS)
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_interactions(docs, marks).collect()}
    assert found.keys() == want.keys()
    for (part, order, step), cell in want.items():
        r = found[part, order, step]
        assert {name: r[name] for name in cell} == dict(cell) and r.shapley == total[part, order[step - 1]]
    assert filter_audit.filter_interactions(docs.limit(0), marks).count() == 0
