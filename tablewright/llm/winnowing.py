"""Finding benchmark passages in documents by winnowing.

Of each window of ``WINDOW - GRAM + 1`` consecutive word ``GRAM``-grams only the
least hash is kept. Two texts that share ``WINDOW`` words in a row share such a
fingerprint, so a join on fingerprints misses no shared window. Each hit is
then extended: the full windows that cover it are compared. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import id_and_text, stored

WINDOW = 13  # words in a row that count as a copied passage
GRAM = 6
# A fingerprint holds a hash in its upper bits and a word position in these lower ones.
POSITION_BITS = 30
# Item-side tables of at most this many rows and listed items are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hashed(df: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns, the word hashes ``h`` of ``text`` and their number ``n``."""
    return (df.select(*kept, words(F.col("text")).alias("w"))
            .select(*kept, F.transform("w", lambda w: F.xxhash64(w)).alias("h"), F.size("w").alias("n")))


def _fingerprints(hashed: DataFrame, *kept: str) -> DataFrame:
    """One row per fingerprint: ``kept``, its hash ``f`` and the word position ``at`` where its gram starts."""
    low = (1 << POSITION_BITS) - 1
    span = WINDOW - GRAM + 1
    grams = F.transform(F.sequence(F.lit(0), F.col("n") - GRAM), lambda i: F.xxhash64(*[F.get("h", i + j) for j in range(GRAM)]).bitwiseAND(~low).bitwiseOR(i.cast("long")))
    least = F.transform(F.sequence(F.lit(0), F.col("n") - WINDOW), lambda i: F.least(*[F.get("g", i + j) for j in range(span)]))
    return (hashed.filter(F.col("n") >= WINDOW).select(*kept, "n", grams.alias("g"))
            .select(*kept, "n", F.explode(F.array_distinct(least)).alias("v"))
            .select(*kept, "n", F.col("v").bitwiseAND(~low).alias("f"), F.col("v").bitwiseAND(low).cast("int").alias("at")))


def _digest(start: Column, length: Column) -> Column:
    """96 bits that stand for the words from ``start`` on."""
    part = F.slice("h", start + 1, length)
    return F.struct(F.xxhash64(part, length).alias("a"), F.hash(part, length).alias("b"))


def _bounded(df: DataFrame, size: Column | None = None) -> DataFrame:
    """Store ``df`` and mark it for broadcast if the sum of its rows' sizes (each 1 by default) allows that."""
    df = stored(df)
    total = df.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def _covered(spans: Column) -> Column:
    """The number of words inside any of the (start, length) spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct((state["words"] + F.greatest(F.lit(0), end - F.greatest(state["end"], span["start"]))).alias("words"),
                        F.greatest(state["end"], end).alias("end"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["words"])


def copied_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the words of ``docs`` that lie inside a passage of ``items``.

    A passage is ``WINDOW`` consecutive words of an item, or all words of an
    item that has fewer. Returns one row per input document: its id,
    ``n_words``, ``n_hit`` (words inside any occurrence of a passage),
    ``item_ids`` (as sorted strings, of the items whose passages occur) and
    ``mark``, the xxhash64 of the text, which with the id names the row.

    Null texts count as empty and have no words; items without words match
    nothing; items without an id count as hits but are not listed. Rows that
    repeat an id and text have equal results. Documents go through at most one
    shuffle, towards the rows with a fingerprint hit.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("mark", F.xxhash64("text"))
    hashed = _hashed(rows, "id", "mark")
    known = stored(_hashed(id_and_text(items, item_col, item_text_col), "id").filter("n > 0"))

    # Every window of the items, with the items that have it.
    length = F.least(F.col("n"), F.lit(WINDOW))
    windows = _bounded(known.select("id", length.alias("length"), "h", F.explode(F.sequence(F.lit(0), F.col("n") - length)).alias("start"))
                       .select(F.col("id").cast("string").alias("item"), _digest(F.col("start"), F.col("length")).alias("d"))
                       .groupBy("d.a", "d.b").agg(F.collect_set("item").alias("items")), F.size("items") + 1)

    # Fingerprint hits, as ranges of window starts to look at.
    marks = _bounded(_fingerprints(known).select("f").distinct())
    hits = (_fingerprints(hashed, "id", "mark").join(marks, "f")
            .select("id", "mark", F.greatest(F.lit(0), F.col("at") - (WINDOW - GRAM)).alias("low"),
                    F.least(F.col("at"), F.col("n") - WINDOW).alias("high"), F.lit(WINDOW).alias("length")))
    short = known.filter(F.col("n") < WINDOW)
    if not short.isEmpty():
        # A shorter item has one window, whose least word hash is its fingerprint.
        anchors = _bounded(short.select(F.array_min("h").alias("f"), (F.array_position("h", F.array_min("h")) - 1).cast("int").alias("shift"), F.col("n").alias("length")).distinct())
        start = F.col("at") - F.col("shift")
        hits = hits.unionByName(
            hashed.select("id", "mark", "n", F.posexplode("h").alias("at", "f")).join(anchors, "f")
            .filter((start >= 0) & (start + F.col("length") <= F.col("n")))
            .select("id", "mark", start.alias("low"), start.alias("high"), "length"))
    hits = hits.groupBy("id", "mark").agg(F.collect_set(F.struct("low", "high", "length")).alias("hits"))

    # Extend: compare the windows around each hit.
    around = F.array_distinct(F.flatten(F.transform("hits", lambda x: F.transform(F.sequence(x["low"], x["high"]), lambda s: F.struct(s.alias("start"), x["length"].alias("length"))))))
    near = _hashed(rows.join(hits.withColumnsRenamed({"id": "_id", "mark": "_mark"}), F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))), "id", "mark", "hits")
    checked = (near.withColumn("around", around)
               .select("id", "mark", F.explode(F.transform("around", lambda x: F.struct(x.alias("span"), _digest(x["start"], x["length"]).alias("d")))).alias("x"))
               .select("id", "mark", "x.span", "x.d.a", "x.d.b"))
    found = (checked.join(windows, ["a", "b"]).groupBy("id", "mark")
             .agg(_covered(F.collect_set("span")).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    found = found.withColumnsRenamed({"id": "_id", "mark": "_mark"})
    return (rows.select("id", "mark", F.size(words(F.col("text"))).cast("long").alias("n_words"))
            .join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "mark"))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least one word, and a twentieth of all words, lie in copied passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns) -> DataFrame:
    """Documents without those that :func:`is_contaminated` holds for; all columns stay."""
    bad = (copied_passages(docs, items, id_col, text_col, **columns).filter(is_contaminated(F.col("n_words"), F.col("n_hit")))
           .select(F.col(id_col).alias("bad_id"), F.col("mark").alias("bad_mark")).distinct())
    row = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("mark"))
    return row.join(bad, F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("mark") == F.col("bad_mark")), "left_anti").select("row.*")
