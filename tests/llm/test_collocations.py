"""Phrase counts and collocations against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablewright.llm.collocations import collocations


def _plain(rows, top, least):
    """The same rows from dictionaries of all phrases."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if a >= least and " " in p}
        longer = defaultdict(int)
        for p, a in phrases.items():
            w = p.split(" ")
            for size in range(2, len(w)):
                for i in range(len(w) - size + 1):
                    longer[" ".join(w[i:i + size])] = max(longer[" ".join(w[i:i + size])], a)
        scored = []
        for p, a in phrases.items():
            if 100 * longer[p] >= 80 * a:
                continue
            w = p.split(" ")
            score, _, l, r = min((2000000 * a // (counts[" ".join(w[:k])] + counts[" ".join(w[k:])]), k, counts[" ".join(w[:k])], counts[" ".join(w[k:])])
                                 for k in range(1, len(w)))
            scored.append((-score, -a, p.encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    # Made-up texts: phrases at all edges, repeated words, control characters, other languages, nulls and empty texts.
    texts = [("en", "New York City is not new york; NEW YORK city, a a a a a a."), ("en", "a\x01 b a b\ta  b.a b\x01 c"), (None, "über über ÜBER den Wolken über den Wolken"),
             ("und", "über den Wolken"), ("x y\n", "new york city"), ("en", None), ("fr", ""), ("fr", "..,\n"), ("en", "the end of the end of the end " * 40)]
    rows = [row for i, row in enumerate(texts) for _ in range(1 + i % 3)] * 2
    df = spark.createDataFrame([(t, "extra", lang) for lang, t in rows], "text string, phrase string, lang string").repartition(5)
    for top, least in ((2000, 2), (3, 5)):
        got = collocations(df, top=top, least=least)
        assert sorted(map(tuple, got.collect())) == _plain(rows, top, least)
    assert collocations(df.filter(F.lit(False))).count() == 0


def test_collocations_of_given_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == _plain(rows, 2000, 30)
