"""Collocations against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillstar.llm.phrases import collocations


def brute_collocations(docs, longest, support, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = set()
        for p, a in frequent.items():
            inner = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            covered |= {q for q in inner if 100 * a >= 50 * f[q]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("longest, support, top, shard_words", [(3, 10, 2000, 1 << 21), (3, 10, 7, 500), (4, 40, 50, 3000), (2, 300, 50, 9000)])
def test_collocations(spark, longest, support, top, shard_words):
    rng = random.Random(support)
    words = ["New", "york", "é", "É", "a\x1cb", "the", "of", "x" * 300, "#"]  # all made up for this test
    docs = [(None, None), ("en", ""), ("en", " ,.\n"), ("de", "one"), (None, "Über das " * 30), ("en", "in new york " * 4000)]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", "  ", ", ", "\r\n"]) for _ in range(rng.randint(1, 90)))
        docs.append((rng.choice(["en", "fr"]), text))
    table = spark.createDataFrame([(lang, text, 1, "q") for lang, text in docs], "lang string, text string, n int, phrase string")
    found = sorted(tuple(r) for r in collocations(table, longest, support, top=top, shard_words=shard_words).collect())
    assert found == brute_collocations(docs, longest, support, top)
    assert found


def test_common_phrase_beyond_64_bits(spark):
    table = spark.createDataFrame([("en", "a b " * 1_500_000)], "lang string, text string")
    best = collocations(table, longest=2).first()
    assert (best.a, best.l, best.r, best.n) == (1_500_000, 1_500_000, 1_500_000, 3_000_000)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
