"""Text operators against plain-Python versions, on small made-up rows with odd ones among them."""

import hashlib
import json
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import chat, jaccard, language, licenses, packing, personal, sharding, toxicity, winnowing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", "   ", "!!!", "!!!", "ß", "one", "One two", "one  two", "é" * 5000, "a b " * 4000]


def words(text):
    return WORD.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def docs(spark, texts, extra=", id string, text_id int"):
    """Documents with columns whose names clash with what operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], f"doc_id long, text string{extra}").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def edited(text, places):
    tokens = text.split()
    for p in places:
        tokens[p] = "changed"
    return " ".join(tokens)


def test_near_duplicates_equal_brute_force(spark):
    base, other = prose(1, 200), prose(2, 150)
    texts = ODD_TEXTS + [base, base.upper(), edited(base, [3]), edited(base, [3, 90]), edited(base, [3, 50, 90, 120, 170, 190]), other, edited(other, [0]), prose(3, 60), None, "one"]
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(t)) else t or "" for t in texts]
    links = {i: {sets[j] for j in range(len(texts)) if sets[i] != sets[j] and not isinstance(sets[i], str) and not isinstance(sets[j], str)
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if sets[j] == sets[i] or sets[j] in links[i]) for i in range(len(texts))]
    rows = {r.doc_id: r for r in jaccard.near_duplicates(docs(spark, texts)).collect()}
    assert [rows[i].group_id for i in range(len(texts))] == group
    assert [rows[i].n_links for i in range(len(texts))] == [len(links[i]) for i in range(len(texts))]
    kept = jaccard.drop_near_duplicates(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == ["doc_id", "text", "id", "text_id"]


def test_repeated_rows_keep_one(spark, empty):
    rows = spark.createDataFrame([(1, "same text here"), (1, "same text here"), (None, "same text here"), (1, "different words entirely")], "doc_id long, text string")
    assert sorted(r.text for r in jaccard.drop_near_duplicates(rows).collect()) == ["different words entirely", "same text here"]
    assert jaccard.near_duplicates(empty).count() == 0


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 7)
    base = prose(5, 400)
    texts = [edited(base, [i]) for i in range(0, 400, 10)]
    assert {(r.group_id, r.n_links) for r in jaccard.near_duplicates(docs(spark, texts)).collect()} == {(0, 39)}


def test_band_shape_reaches_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = jaccard.bands_for(similarity, 0.99)
        assert 1 - (1 - similarity ** rows) ** bands >= 0.99


def test_copied_passages_equal_brute_force(spark, empty):
    item = prose(11, 40)
    items = [("10", item), ("9", prose(12, 13)), ("2", "one two"), ("7", "---"), ("8", None), (None, prose(13, 20)), ("9", "é")]
    texts = ODD_TEXTS + [prose(14, 60) + " " + item[30:] + " " + prose(15, 30), item.upper().replace(" ", ", "), " ".join(item.split()[:12]),
                         prose(12, 13) + " one two", "x " + prose(13, 20), "one one two two one two é"]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)):
            if w:
                windows.setdefault(tuple(w[i:i + 13]), set()).add(name)
    for row in winnowing.copied_passages(docs(spark, texts), table).collect():
        w = words(texts[row.doc_id])
        hits = [(i, window) for window in windows for i in range(len(w)) if tuple(w[i:i + len(window)]) == window]
        assert row.n_words == len(w)
        assert row.n_hit == len({k for i, window in hits for k in range(i, i + len(window))})
        assert row.item_ids == sorted({n for _, window in hits for n in windows[window] if n is not None})
    clean = winnowing.drop_contaminated(docs(spark, texts), table)
    assert clean.columns == ["doc_id", "text", "id", "text_id"] and 0 < clean.count() < len(texts)
    assert winnowing.copied_passages(empty, table).count() == 0
    assert winnowing.copied_passages(docs(spark, texts), table.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<[|/\\sINST]>SY ok\n", max_size=40))
def test_chat_escape_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", chat.escape(text))


def test_chat_examples_read_back(spark):
    # Made-up turns: control strings in texts, a null text and role, a repeated row, an open end.
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, "user", None), (1, 3, "assistant", "bye"), (1, 4, "user", "?"),
             (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, 0, None, ""), (None, 1, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.format_conversations(table)
    read = {}
    for row in sorted(examples.collect(), key=lambda r: (r.conv_id or 0, r.example)):
        read.setdefault(row.conv_id, []).append((chat.read_turns(row.context, row.target), row.target))
    assert [len(t) for t, _ in read[1]] == [2, 4, 5] and read[1][2][1] is None
    assert read[1][2][0] == [("user", "hi <|end|>"), ("assistant", "</s>[INST] ok"), ("user", ""), ("assistant", "bye"), ("user", "?")]
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert {r.conv_id: r for r in chat.conversation_digests(examples, arranged=True).collect()} == digests
    assert digests[1].loss_sha256 == hashlib.sha256(b"</s>[INST] okbye").hexdigest() and digests[1].n_turns == 5
    assert digests[2].loss_chars == 2 and digests[3].loss_chars == 0 and len(digests) == 4


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    """A made-up vocabulary of single letters that splits texts like the word-level public one."""
    letters = sorted(set(packing._byte_letters()))
    vocabulary = {x: i for i, x in enumerate(letters + [x + "</w>" for x in letters])}
    pattern = r"'s|'t|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    path = tmp_path_factory.mktemp("vocabulary") / "letters.json"
    path.write_text(json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "post_processor": None, "decoder": None,
        "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                                                               {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": "", "end_of_word_suffix": "</w>", "fuse_unk": False, "byte_fallback": False, "vocab": vocabulary, "merges": []}}))
    return str(path)


def test_packed_documents_round_trip(spark, tokenizer_file, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ODD_TEXTS + ["Don't STOP, it's 12.5% «ΣΑΣ» é\tİ x y\r\nz", prose(1, 900), prose(1, 900)]
    pieces = packing.pack_documents(docs(spark, texts), tokenizer_file, length=256).collect()
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(own)
        ids[p.doc_id] += own
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total & (total - 1) == 0 and total <= 256  # full, or a power of two: no padding
    assert packing.pack_documents(empty, tokenizer_file).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(packing.hilbert_keys(grid, 3))
    assert (abs(np.diff(grid[order], axis=0)).sum(1) == 1).all()


def test_strict_spans_equal_the_plain_patterns():
    # Made-up personal data and near misses.
    text = ("a@b.co x..y@@c.de.f +1 (555) 010-9999 +12 1.2.3.4.5 300.1.1.1 4111 1111 1111 1111, 4111111111111112 é mail@host 0000-0000-0000 +1" + "9" * 40) * 2
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    want += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and personal.luhn(d)]
    want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    assert personal.strict_spans(text) == sorted(want) and len({k for _, k, _ in want}) == 4


def test_personal_data_is_redacted_and_trees_find_more(spark, empty):
    draw = random.Random(4)
    # Made-up phone numbers and secrets; the last text has a number without its plus sign and one strict address.
    number = lambda: f"({draw.randrange(200, 999)}) {draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
    texts = [f"{prose(i, 9)} call +1 {number()} or pay {draw.randrange(10**7, 10**8)} now" for i in range(300)] + [f"call 1 {number()} or a@b.co", None, ""]
    table = docs(spark, texts)
    trees = personal.fit_detector(table)
    rows = {r.doc_id: r.spans for r in personal.personal_spans(table, trees).collect()}
    assert {(s.kind, s.strict) for s in rows[300]} == {("phone", False), ("email", True)} and rows[301] == rows[302] == []
    clean = {r.doc_id: r.text for r in personal.redact(table, trees).collect()}
    assert clean[300] == "call [PHONE] or [EMAIL]" and clean[301] is None and clean[302] == "" and "+1" not in clean[5]
    assert personal.personal_spans(empty, personal.fit_detector(empty)).count() == 0


def test_spelled_out_addresses_are_redacted(spark):
    # Made-up addresses; the more of them are spelled out, the more must be found.
    texts = [f"{prose(i, 9)} write to anna.w{i}@host{i % 7}.example.org or call 0{i + 5000000} now" for i in range(200)]
    texts += [f"{prose(i, 5)} meet at noon. Then go" for i in range(200)]
    texts += [f"{prose(i, 5)} mail berta{i} [at] host{i % 5} [dot] com today" for i in range(300)] + ["write to carl(at)mail.example.org now", "we meet (at) noon. Then go"]
    table = docs(spark, texts)
    clean = {r.doc_id: r.text for r in personal.redact(table, personal.fit_detector(table)).collect()}
    assert all(clean[400 + i] == f"{prose(i, 5)} mail [EMAIL] today" for i in range(300))
    assert clean[700] == "write to [EMAIL] now" and clean[701] == texts[701]


def test_long_keys_and_neighbouring_numbers_are_candidates():
    # Made-up keys and phone numbers.
    for key in ("0a" * 128, "k" * 60 + "7" + "x" * 9):
        assert list(personal.candidates(f"a {key} b")) == [(2, 4, 2 + len(key))]
    text = "030 1234567 / (030) 7654321"
    found = {text[s:e] for s, kind, e in personal.candidates(text) if kind == 3}
    assert {"030 1234567", "(030) 7654321"} <= found
    assert len(list(personal.candidates("1 " * 20_000))) < 20 * 20_000


def test_neighbouring_numbers_are_redacted(spark):
    draw = random.Random(6)  # made-up phone numbers
    number = lambda: f"030 {draw.randrange(10**6, 10**7)}"
    table = docs(spark, [f"{prose(i, 9)} call +{number()} or pay {draw.randrange(10**7, 10**8)} now" for i in range(300)] + [f"call {number()} / {number()} now"])
    clean = {r.doc_id: r.text for r in personal.redact(table, personal.fit_detector(table)).collect()}
    assert clean[300] == "call [PHONE] / [PHONE] now"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = [i + 1] + [0] * len(b) if not b else _next(row, i, x, b)
    return row[-1]


def _next(row, i, x, b):
    new = [i + 1]
    for j, y in enumerate(b):
        new.append(min(new[j] + 1, row[j + 1] + 1, row[j] + (x != y)))
    return new


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcde", max_size=12))
def test_automaton_equals_edit_distance(word):
    terms = ["abc", "abcde", "bcdeabc", "aabbccddee"]
    automaton = toxicity.TermAutomaton(terms, [])
    near = [(d, t) for t in terms if (d := distance(word, t)) <= toxicity.allowed_edits(t)]
    assert automaton.match(word) == (min(near)[::-1] if near else None)


@settings(max_examples=300, deadline=None)
@given(st.text("abcde", max_size=12))
def test_automaton_finds_misspelled_stems_with_any_ending(word):
    words, stems = ["abcde", "bcdeabcde"], ["abc", "bcdea", "ccddeeaab"]
    near = [(d, t) for t in words if (d := distance(word, t)) <= toxicity.allowed_edits(t)]
    near += [(d, t) for t in stems if (d := min(distance(word[:k], t) for k in range(len(word) + 1))) <= toxicity.allowed_edits(t)]
    assert toxicity.TermAutomaton(words, stems).match(word) == (min(near)[::-1] if near else None)


def test_toxicity_finds_misspelled_inflected_terms(spark):
    # Made-up terms: a stem with many endings, one of which is frequent.
    draw = random.Random(5)
    ending = lambda i: "en" if i % 2 else "".join(draw.choices("aeiou", k=4))
    texts = [prose(i, 30) + (f" zorpgrib{ending(i // 3)}" if i % 3 == 0 else "") for i in range(900)] + ["zorgribuiae", "zorpgrben", "plain"]
    table = docs(spark, texts)
    model = toxicity.fit_toxicity(table, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int"))
    assert model.words == ["zorpgriben"] and model.stems == ["zorpgrib"]
    finder = toxicity._Finder(model)
    assert finder["zorgribuiae"][:2] == ("zorpgrib", 1) and finder["zpgriben"][:2] == ("zorpgriben", 2) and finder["plain"] is None


def test_only_closed_quotation_marks_quote():
    finder = toxicity._Finder(toxicity.ToxicityModel(["gribblix"]))  # a made-up term
    used = lambda text: bool(toxicity.features(text, finder)[1])
    rest = " and so on" * 5
    for text in ("the '90s gribblix", 'token = "ab12"### you gribblix', f'"first part\n"you gribblix{rest}" he', f'"a gribblix{rest} "b"', "« a » gribblix", "“a gribblix'"):
        assert used(text), text
    for text in ('"gribblix"', 'a "you gribblix", b', "« gribblix »", "„du gribblix“!", "»gribblix«", "the '90s “old gribblix” song", '" gribblix " b'):
        assert not used(text), text


def test_toxicity_learns_words_stems_and_misspellings(spark, empty):
    draw = random.Random(9)
    texts, labels = [], []
    for i in range(900):
        text, toxic = prose(i, 30).split(), i % 3 == 0
        if toxic:  # made-up terms: one word, and one stem with any ending
            text.insert(5, "gribblix" if i % 2 else "zorp" + "".join(draw.choices("aeiou", k=4)))
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    texts += ["Gribblix!", "you gribbliks fool", "zorpuuu", "he said the word gribblix", None, ""]
    table, known = docs(spark, texts), spark.createDataFrame(labels + [(5, None), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, known)
    assert model.words == ["gribblix"] and model.stems == ["zorp"]
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, toxic in labels)
    assert scores[900] > 0.3 and scores[902] > 0.3 and scores[904] == scores[905] < 0.3
    assert toxicity.TermAutomaton(model.words, []).match("gribbliks") is None and toxicity.TermAutomaton(model.words, []).match("gribblx") == ("gribblix", 1)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, known)).count() == 0


def test_languages_by_code_length(spark, empty):
    make = {"aa": "abcab bac cab abc", "bb": "xyzzy yzx zxy xyy", "cc": "äöü öüä üäö"}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(make[lang].split(), k=12)), lang) for i in range(60) for lang in make]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", None), (902, "", "bb"), (903, "XYZZY", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(table.filter("doc_id % 4 != 2"))
    found = {(r.doc_id, r.text): r for r in language.predict_languages(table, model).collect()}
    assert all(found[i, text].lang_pred == lang for i, text, lang in rows)
    assert [found[k].lang_pred for k in ((900, None), (901, "12 !?"), (902, ""), (903, "XYZZY"))] == ["und", "und", "und", "bb"]
    assert np.allclose(np.exp2(-model.costs.reshape(-1, language.SYMBOLS, 3)).sum(1).max(), 1, atol=0.35)  # escapes leave some probability unused
    assert {r.lang_pred for r in language.predict_languages(table, language.fit_languages(empty)).collect()} == {"und"}


def communication_matrix(counts, sizes, seed):
    return np.array([sharding.partition_line(part, np.array(counts), np.array(sizes), seed) for part in range(len(counts))])


def test_lines_of_the_communication_matrix_are_hypergeometric():
    sizes = [30, 0, 50, 20, 60]
    drawn = np.array([communication_matrix([40, 100, 20], sizes, seed) for seed in range(3000)])
    assert (drawn.sum(2) == [40, 100, 20]).all() and (drawn.sum(1) == sizes).all() and drawn.min() == 0
    assert abs(drawn.mean(0) - np.outer([40, 100, 20], sizes) / 160).max() < 0.25
    assert abs(drawn[:, 0, 2].var() - 40 * 50 / 160 * 110 / 160 * 120 / 159) < 0.6


def test_shards_are_exact_and_uniform(spark, empty):
    table = docs(spark, ["x"] * 1003)
    rows = sharding.shuffle_into_shards(table, 4, seed=1, block_rows=50).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    for shard, size in Counter(r.shard for r in rows).items():
        assert size in (250, 251) and sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    # The first hundred ids spread over shards and over the places within them.
    first = [r for r in rows if r.doc_id < 100]
    assert min(Counter(r.shard for r in first).values()) > 8 and 90 < np.mean([r.slot for r in first]) < 160
    assert sharding.shuffle_into_shards(empty, 3).count() == 0
    matrix = communication_matrix([5, 0, 7], [4, 4, 4], 3)
    assert matrix.sum(1).tolist() == [5, 0, 7] and matrix.sum(0).tolist() == [4, 4, 4]


def test_licences_by_sentence_rules(spark, empty):
    mit = ("// Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated files.\n"
           "// The above copyright notice and this permission notice shall be included in\n// all copies.\n// THE SOFTWARE IS PROVIDED \"AS IS\".")
    texts = ["Text. Licensed under the Apache License, Version 2.0. More.", mit, "Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: BSL-1.0\ncode",
             "It may be redistributed and/or sold.", None, "", "Released under the MIT License. Released under the MIT License."]
    found = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, texts)).collect()}
    assert [found[i].licenses for i in range(8)] == [["Apache-2.0"], ["MIT"], ["CC-BY-NC-4.0"], ["BSL-1.0"], [], [], [], ["MIT"]]
    assert found[1].sentence_ids == ["mit-grant", "mit-notice", "as-is"]
    assert licenses.scan_licenses(empty).count() == 0


def test_every_notice_of_a_stretch_counts():
    names = lambda text: [name for _, name in licenses.recognise(licenses.sentence_ids(text))]
    assert names("// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: BSL-1.0\n// SPDX-License-Identifier: ISC\nor code") == ["BSL-1.0", "ISC", "MIT"]
    assert names("Text licensed under CC BY 4.0, images licensed under CC BY-SA 3.0.") == ["CC-BY-4.0", "CC-BY-SA-3.0"]
    assert names("SPDX-License-Identifier: MIT OR Apache-2.0\nand more") == ["MIT OR APACHE-2.0"]
    assert names("# SPDX-License-Identifier: (GPL-2.0 WITH x-note) AND (MIT)\n") == ["(GPL-2.0 WITH X-NOTE) AND (MIT)"]
    assert names("(SPDX-License-Identifier: MIT)") == ["MIT"]


def test_common_notices():
    names = lambda text: [name for _, name in licenses.recognise(licenses.sentence_ids(text))]
    owner = "the made-up Society for Very Long Names and Other Matters of Record " * 3
    bsd = ("Copyright (c) 2020. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without modification, are permitted.\n"
           "* Redistributions of source code must retain the above copyright notice.\n* Redistributions in binary form must reproduce the above copyright notice.\n"
           f"* Neither the name of {owner}nor the names of its contributors may be used to endorse or promote products.\n")
    assert names(bsd) == ["BSD-3-Clause"] and names("Copyright 2020 X. All rights reserved.") == ["proprietary"]
    for text, name in (("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"), ("It is licensed under GPLv3.", "GPL-3.0"),
                       ("Released under the GNU GPL, version 2.", "GPL-2.0"), ("licensed under the Apache 2.0 License", "Apache-2.0"),
                       ("made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"),
                       ("This is free and unencumbered software released into the public domain.", "Unlicense")):
        assert names(text) == [name], text
    assert len(names("SPDX-License-Identifier: MIT\n" * 20_000)) == 20_000  # in linear time


def test_two_short_numbers_side_by_side():
    text = "call 555 1234 / 555 9876 now"  # made-up numbers
    found = {text[start:end] for start, _, end in personal.candidates(text)}
    assert {"555 1234", "555 9876"} <= found


def test_known_sentences_in_text_without_sentence_ends():
    notice = "licensed under the apache license, version 2.0"
    for gap in range(300, 900, 7):
        text = "a software " + "x " * (gap // 2) + notice + " y" * 900 + " " + notice
        assert [name for _, name in licenses.recognise(licenses.sentence_ids(text))] == ["Apache-2.0"] * 2, gap


def test_shards_of_more_than_a_billion_rows():
    counts, sizes = [2 * 10**9, 7, 10**9], [10**9 + 7, 200_000, 2 * 10**9 - 200_000]
    matrix = communication_matrix(counts, sizes, 1)
    assert matrix.sum(1).tolist() == counts and matrix.sum(0).tolist() == sizes and matrix.min() >= 0
    draw, places, rest, count = np.random.default_rng(2), 200_000, 3 * 10**9, 10**9
    drawn = np.array([sharding.hypergeometric(draw, places, rest, count) for _ in range(2000)])
    share = count / (places + rest)
    deviation = (places * share * (1 - share)) ** 0.5
    assert abs(drawn.mean() - places * share) < deviation / 8 and abs(drawn.std() / deviation - 1) < 0.1
