"""Repeated passages against a plain dictionary of all windows."""

import random
from collections import Counter, defaultdict

import pytest

from tablewright.llm.substrings import SuffixAutomaton, remove_repeats, repeated_spans


def _plain(rows, size):
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    places = defaultdict(int)
    for _, words in split:
        for i in range(len(words) - size + 1):
            places[tuple(words[i:i + size])] += 1
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if places[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


def test_automaton_counts_all_runs():
    rng = random.Random(3)
    passages = Counter(tuple(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(12))
    automaton = SuffixAutomaton(passages)
    runs = Counter()
    for words, times in passages.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                runs[words[i:j]] += times
    for words in passages:
        for size in (1, 3, 5):
            spans = list(automaton.repeats(words, size))
            covered = {i for first, after in spans for i in range(first, after - size + 1)}
            assert covered == {i for i in range(len(words) - size + 1) if runs[words[i:i + size]] > 1}


def _texts():
    """Made-up texts: exact and near copies, shared passages at every length, periodic and very short ones."""
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [fresh(n) for n in (7, 8, 9, 30, 200)]
    texts = [None, "", " \t\n", "one two", "a " * 50, "a b " * 30, "x y " + "é\x85z " * 9]
    for i in range(60):
        texts.append(" ".join([fresh(rng.randrange(12)), rng.choice(shared), fresh(rng.randrange(12)), rng.choice(shared)]))
    long = texts[20].split(" ")
    for i in range(10):
        copy = list(long)
        copy[rng.randrange(len(copy))] = "changed"
        texts.append("\n".join(copy))
    texts += [texts[30]] * 3 + [fresh(40)]
    return list(enumerate(texts))


@pytest.mark.parametrize("most_passages", [2000, 4])
def test_repeats_equal_a_plain_count(spark, most_passages):
    rows = _texts()
    df = spark.createDataFrame([(text, doc, 0) for doc, text in rows], "text string, doc_id long, spans int").repartition(4)
    got = sorted(map(tuple, remove_repeats(df, size=8, most_passages=most_passages).collect()))
    assert got == _plain(rows, 8)
    assert remove_repeats(df.filter("doc_id < 0")).count() == 0


@pytest.mark.parametrize("most_known", [0, 200, 1 << 20])
def test_common_passages_are_found_in_place(spark, most_known):
    """A passage of very many documents gives a span for each of them, not a row for each of its windows."""
    rng = random.Random(7)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    common, pairs = fresh(200), [fresh(20) for _ in range(30)]
    start = common.split(" ", 12)[:12]
    # Made-up texts: all hold the common passage, and two each go on alike after its first words.
    rows = [(i, " ".join([fresh(3), common, fresh(3), *start, pairs[i // 2], fresh(3)])) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    spans = repeated_spans(df, size=15, most_passages=10, most_known=most_known)
    gone = {doc: set() for doc, _ in rows}
    for row in spans.collect():
        gone[row.id].update(range(row.first, row.after))
    assert [(doc, len(words)) for doc, words in gone.items()] == [(doc, n) for doc, _, n, _ in _plain(rows, 15)]
    if most_known:
        assert spans.filter("first < 180").count() <= 60 * 3


def test_repeats_of_given_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, remove_repeats(docs).collect())) == _plain(rows, 35)
