"""Licence notices against a plain comparison of every block with every notice."""

import random
import re

from gated_progress.llm import licenses
from gated_progress.llm.licenses import BLOCK, CONTAINED, NOTICES, PHRASES, STEP


def model(text):
    """n_words, places, base labels, labels and score, without filters or orders."""
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    base = [(at, p.label) for p in PHRASES for at in range(len(words)) if words[at : at + len(p.text.split())] == p.text.split()]
    labels, best = {label for _, label in base}, 0.0
    for at in range(0, len(words), STEP):
        block = set(words[at : at + BLOCK])
        for notice in NOTICES:
            sought = set(notice.text.split())
            share = len(sought & block) / len(sought)
            if share >= CONTAINED:
                labels.add(notice.label)
                best = max(best, share)
    return len(words), sorted(at for at, _ in base), sorted({label for _, label in base}), sorted(labels), 1.0 if base else best


def test_equals_the_plain_comparison(spark, documents):
    draw = random.Random(11)
    common = "the of a this work is under license software version general public free été copy file".split()

    def filler(n):
        return [draw.choice(common) if draw.random() < 0.5 else f"w{draw.randrange(500)}" for _ in range(n)]

    texts = [None, "", "...", "CC BY-NC", "Under the MIT\nLicense under THE mit license", "cc by", "apache license version 20"]
    for _ in range(150):
        words = filler(draw.randrange(200))
        for notice in draw.sample(NOTICES + PHRASES, draw.randrange(3)):
            kept = [w for w in notice.text.split() if draw.random() < draw.choice([1.0, 0.9, 0.75])]
            at = draw.randrange(len(words) + 1)
            words[at:at] = kept
        texts.append(draw.choice([" ", ", ", "\n"]).join(words))
    texts += texts[-2:]
    found = licenses.find_licenses(documents(list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    kinds = set()
    for row in found:
        expected = model(texts[row["document"]["doc_id"]])
        assert (row["n_words"], row["places"], row["base_labels"], row["labels"], row["score"]) == expected
        kinds |= set(expected[3])
    assert kinds == {n.label for n in NOTICES}


def test_empty_table_and_clashing_columns(spark, documents):
    assert licenses.find_licenses(documents([])).collect() == []
    docs = documents([(1, "Released under the MIT License.")]).selectExpr("doc_id", "text", "1 as words", "2 as labels", "3 as blocks", "4 as held")
    row = licenses.find_licenses(docs).first()
    assert (row["document"]["labels"], row["labels"], row["places"]) == (2, ["mit"], [1])
