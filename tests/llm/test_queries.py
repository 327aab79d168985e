"""The ready-made corpus jobs' columns against plain Python, and the pipeline on unusual documents."""

import hashlib
import os
import re
from collections import defaultdict
from zlib import crc32

import pytest

import corpus_pipeline
from tablewright.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_columns(spark, small, texts):
    words = lambda text: WORD.findall((text or "").encode().lower().decode())
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect():
        own = words(text)
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows[tuple(own[i:i + 13])].add(str(item))
    sizes = {len(w) for w in windows}
    for row in queries.benchmark_contamination(spark, small).collect():
        own, hit, items = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                found = windows.get(tuple(own[i:i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        assert tuple(row)[1:6] == (len(own), len(hit), len(items), _sha(",".join(sorted(items))), len(hit) > 0 and 20 * len(hit) >= len(own))


def test_shard_columns(spark, small, texts):
    rows = queries.shard_slots(spark, small).collect()
    slots = defaultdict(list)
    for row in rows:
        data = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, crc32(data), "rows", None)
        slots[row.shard].append(row.slot)
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts) and set(slots) == set(range(24))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_passage_columns(spark, small, texts):
    places = defaultdict(int)
    split = {doc: text.encode().split() for doc, text in texts.items()}
    for words in split.values():
        for i in range(len(words) - 34):
            places[tuple(words[i:i + 35])] += 1
    for row in queries.repeated_passages(spark, small).collect():
        words = split[row.doc_id]
        gone = {j for i in range(len(words) - 34) if places[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert tuple(row)[1:4] == (len(words), len(gone), _sha(kept))


def test_held_out_rows_and_labels(spark, small, texts):
    for row in queries.toxicity_scores(spark, small).collect():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) and row.predicted == int(row.score >= 0.3) and 0 <= row.score <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a vocabulary file")
def test_packed_columns(spark, small, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    lengths = defaultdict(int)
    for row in queries.packed_pieces(spark, small).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [1]
        piece = b"".join(i.to_bytes(4, "little") for i in ids[row.start:row.start + row.length])
        assert (row.ids_crc32, row.doc_tokens) == (crc32(piece), len(ids))
        lengths[row.doc_id] += row.length
    assert all(lengths[doc] == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for doc, text in texts.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a vocabulary file")
def test_pipeline_takes_unusual_documents(spark, tmp_path):
    # Made-up documents: null, empty, repeated and long ones, and a column whose name an operator uses inside.
    long = " ".join(f"w{i % 977}x{i % 13}" for i in range(3000))
    rows = [(0, None, None, 1), (1, "", "en", 2), (2, long, "en", 3), (3, long, "en", 4), (4, "mail a@b.co", None, 5), (5, "!!!", "en", 6)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, id int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0), (4, 0), (2, None)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", "a made-up question that no document holds at all in any form whatever")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert {4, 5} <= kept and len(kept & {2, 3}) == 1  # one of two copies stays
