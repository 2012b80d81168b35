"""Source divergence against sums over every term of every group."""

import random
import re
from collections import Counter, defaultdict

from gated_progress.llm import divergence

DOCUMENTS = "lang string, text string, source string, value bigint"


def model(docs, fewest, top):
    counts, having, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, text, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= fewest]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        of_lang, of_groups = shares(whole), {s: shares(c) for s, c in groups.items()}
        for source, p in of_groups.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), other) for other, q in of_groups.items() if other != source]
            terms = [(-f(p[t], of_lang[t]), t) for t in kept if groups[source][t] and p[t] > of_lang[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return out


def test_equals_the_plain_sums(spark):
    draw = random.Random(3)
    words = ["The", "the", "é", "É", "\U0001f600", "ﬁ", "日本", "x-y", "a1b"] + [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    docs = []
    for _ in range(400):
        lang, source = draw.choice(["en", "de", None, "en"]), draw.choice(["s1", "s2", None, "s4", "s5"])
        weights = [1 + (i * (3 if source == "s1" else 7)) % 11 for i in range(len(words))]
        docs.append((lang, " ".join(draw.choices(words, weights, k=draw.randrange(12))), source))
    docs += [("fr", "seldom", "s1"), ("fr", None, "s2"), ("it", "", "s1")] + docs[:3]
    table = spark.createDataFrame([(*doc, 0) for doc in docs], DOCUMENTS)
    found = divergence.divergence(table, fewest_documents=10, top=10)
    assert {tuple(row) for row in found.collect()} == model(docs, 10, 10)


def test_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], DOCUMENTS)).collect() == []
