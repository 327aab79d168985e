"""Spelling variants against a plain comparison of all words."""

import random

import numpy as np
import pytest

from tablewright.llm.spelling import WordIndex, count_words, group_spellings


def _near(a, b):
    """Whether one code point inserted, deleted or replaced makes one word the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(counts, times):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= times * n else None
        out[word] = (n, len(near), counts[forms[word]] if forms[word] else None)
    rows = []
    for word, (n, n_near, form_n) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, n_near, form_n))
    return sorted(rows)


def _words():
    """Made-up words that are one or two edits apart, with repeated letters and accents."""
    rng = random.Random(4)
    letters, words = "abé", set()
    for _ in range(12):
        word = [rng.choice(letters) for _ in range(rng.randint(7, 11))]
        for _ in range(40):
            other = list(word)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(other))
                other[at:at + rng.randint(0, 1)] = rng.choice(["", *letters, rng.choice("cdefghijklmn")])
            if len(other) >= 7:
                words.add("".join(other))
    return {w: rng.choice([2, 3, 25, 300, 4000]) for w in words if len(w) >= 7}


def test_index_finds_words_with_one_edit_before_their_exact_end():
    words = sorted(_words())
    index = WordIndex(words)
    found = set(map(tuple, index.one_edit(words, np.array([len(w) // 2 for w in words])).tolist()))
    expected = set()
    for i, a in enumerate(words):
        keep = len(a) // 2
        expected |= {(i, j) for j, b in enumerate(words) if b.endswith(a[-keep:]) and (_near(a[:-keep], b[:-keep]))}
    assert found == expected


@pytest.mark.parametrize("shard_words", [20_000, 10])
def test_groups_equal_a_plain_comparison(spark, shard_words):
    counts = _words()
    df = spark.createDataFrame([("x", n, w) for w, n in counts.items()], "form string, n long, word string")
    assert sorted(map(tuple, group_spellings(df, shard_words=shard_words).collect()), key=str) == sorted(_plain(counts, 10), key=str)
    assert group_spellings(df.filter("n < 0")).count() == 0


def test_words_of_texts(spark):
    # Made-up texts: signs and letters outside the range end a word; only A to Z change their case.
    texts = ["Straßenbahn STRASSENBAHN", "straßenbahn's Élégance", None, "", "short words", "abcdefgőhijklmn"]
    got = {r.word: r.n for r in count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {"straßenbahn": 2, "strassenbahn": 1, "Élégance": 1, "abcdefg": 1, "hijklmn": 1}
