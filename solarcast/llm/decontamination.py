"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

A window is ``window`` consecutive words of a benchmark item; a shorter item is
one window. Every word of a window must occur where the window occurs, so its
rarest word alone is the necessary prefix of the join: words are ordered by how
often the documents use them, and only the rarest word of each window is looked
up. A match fixes how item and document lie against each other. Matches too
close to either end of the document for any of their windows are dropped, and
the rest are verified word by word. All steps are DataFrame functions.

Words are runs of digits, a-z and characters outside ASCII, after lower-casing
A-Z. The look-up compares words with every letter lower-cased, which finds all
true matches and is faster; the verification uses the exact words.

The tables made from the benchmark are written before the documents meet them:
Spark then knows their size, and broadcasts them where that is small enough
instead of shuffling every word of every document.

Odd input: NULL texts have no words; repeated items and rows are allowed; items
without an item_id mark words as hit but are not listed; with an empty
benchmark every document is clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.plans.run import Run

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(lowered):
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def exact_words(text):
    """The words of a text column, with A-Z lower-cased."""
    return _split(F.translate(text, _UPPER, _LOWER))


def loose_words(text):
    """The same words with every letter lower-cased: as many, at the same places."""
    return _split(F.lower(text))


def items_of(benchmark: DataFrame) -> DataFrame:
    """Distinct item texts: ``words``, ``item`` (their hash) and ``ids`` (the item_ids that have them)."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("id"), exact_words(F.col("text")).alias("words"))
    items = rows.filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
    return items.withColumn("item", F.xxhash64("words"))


def rarest_words(items: DataFrame, docs: DataFrame, run: Run, window: int = WINDOW) -> DataFrame:
    """The look-up table: each window's rarest word, with its item and place there.

    ``next`` or ``previous`` is the word beside it in the window, which must
    match too. ``lead`` and ``trail`` are the fewest words that any of its
    windows has before and after it. Words to look up are 64-bit hashes.
    """
    placed = items.select("item", F.posexplode(F.transform("words", lambda w: F.xxhash64(F.lower(w)))).alias("at", "word"))
    vocabulary = run.save(placed.select("word").distinct(), "benchmark_words")
    used = docs.select(F.explode(loose_words(F.col("text"))).alias("w")).select(F.xxhash64("w").alias("word"))
    counts = used.join(vocabulary, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    ranked = placed.join(counts, "word", "left").groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("places")
    )
    length = F.least(F.lit(window), F.size("places"))
    # Per window its rarest word; equally rare words are ordered by hash, then place.
    windows = F.transform(
        F.sequence(F.lit(0), F.size("places") - length),
        lambda start: F.struct(
            start.alias("start"),
            F.array_min(
                F.transform(F.slice("places", start + 1, length), lambda p: F.struct(p["n"], p["word"], p["at"]))
            ).alias("rarest"),
        ),
    )
    chosen = ranked.select("item", length.alias("length"), F.explode(windows).alias("w")).select(
        "item", "w.rarest.word", "w.rarest.at",
        (F.col("w.rarest.at") - F.col("w.start")).alias("before"),
        (F.col("w.start") + F.col("length") - 1 - F.col("w.rarest.at")).alias("after"),
    )
    beside = lambda step: F.lower(F.get("words", F.col("at") + step))
    return chosen.join(items.select("item", "words"), "item").groupBy(
        "item", "word", "at",
        F.when(F.col("after") > 0, beside(1)).alias("next"),
        F.when((F.col("after") == 0) & (F.col("before") > 0), beside(-1)).alias("previous"),
    ).agg(F.min("before").alias("lead"), F.min("after").alias("trail"))


def alignments(docs: DataFrame, rarest: DataFrame, items: DataFrame) -> DataFrame:
    """Per document that may hold a window: ``key`` and ``found``, the items and how far each is shifted."""
    words = docs.select("key", loose_words(F.col("text")).alias("words"))
    placed = words.select("key", "words", F.posexplode("words").alias("i", "w")).select(
        "key", "i", F.xxhash64("w").alias("word"), F.size("words").alias("n"),
        F.get("words", F.col("i") + 1).alias("w_next"), F.get("words", F.col("i") - 1).alias("w_previous"),
    )
    matches = (
        (placed["word"] == rarest["word"])
        & (F.col("i") >= F.col("lead")) & (F.col("n") - 1 - F.col("i") >= F.col("trail"))
        & (F.col("next").isNull() | (F.col("next") == F.col("w_next")))
        & (F.col("previous").isNull() | (F.col("previous") == F.col("w_previous")))
    )
    pairs = placed.join(rarest, matches).select("key", "item", (F.col("i") - F.col("at")).alias("shift")).distinct()
    return pairs.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("words", "ids", "shift")).alias("found"))


# Starts, in the document's words, of the windows of a.words that occur at a.shift.
_STARTS = """
  transform(
    filter(
      sequence(0, size(a.words) - least({window}, size(a.words))),
      s -> a.shift + s >= 0
        AND a.shift + s + least({window}, size(a.words)) <= size(words)
        AND slice(words, greatest(a.shift + s + 1, 1), least({window}, size(a.words)))
            = slice(a.words, s + 1, least({window}, size(a.words)))
    ),
    s -> named_struct('start', a.shift + s, 'stop', a.shift + s + least({window}, size(a.words)))
  )
"""

# Words covered by sorted ranges that may overlap.
_COVERED = """
  aggregate(
    array_sort(flatten(transform(hits, h -> h.ranges))),
    named_struct('n', 0, 'stop', 0),
    (seen, r) -> named_struct(
      'n', seen.n + greatest(r.stop - greatest(r.start, seen.stop), 0),
      'stop', greatest(r.stop, seen.stop)),
    seen -> seen.n)
"""


def contamination(docs: DataFrame, benchmark: DataFrame, run: Run, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``key`` (a hash of id and text), ``n_words``,
    ``n_hit``, ``item_ids`` and ``contaminated``.

    A document is contaminated when at least a twentieth of its words lie in
    benchmark windows.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    items = run.save(items_of(benchmark), "items")
    rarest = run.save(rarest_words(items, keyed, run, window), "rarest_words")
    found = run.save(alignments(keyed, rarest, items), "alignments")
    # The suspects' keys alone are small for longer, which spares the other documents' texts the shuffle.
    keys = run.save(found.select("key"), "suspects")
    # explode of a one-element array: the words are computed once, not again in every lambda below.
    suspects = keyed.select("key", "text").join(keys, "key", "left_semi").join(found, "key").select(
        "key", F.explode(F.array(exact_words(F.col("text")))).alias("words"), "found"
    )
    starts = _STARTS.format(window=window)
    verified = suspects.select(
        "key", F.expr(f"filter(transform(found, a -> named_struct('ids', a.ids, 'ranges', {starts})), h -> size(h.ranges) > 0)").alias("hits")
    ).filter(F.size("hits") > 0)
    per_doc = verified.groupBy("key").agg(F.first("hits").alias("hits")).select(
        "key", F.expr(_COVERED).cast("long").alias("n_hit"), F.array_distinct(F.flatten("hits.ids")).alias("item_ids")
    )
    counted = keyed.select("doc_id", "key", F.coalesce(F.size(loose_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    joined = counted.join(per_doc, "key", "left").select(
        "doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
    return joined.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, run: Run) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with.

    Rows are judged one by one: a clean text stays where another row with the
    same doc_id, or also without one, is contaminated.
    """
    dirty = contamination(docs, benchmark, run).filter("contaminated").select("key").distinct()
    return docs.join(dirty, F.xxhash64(docs["doc_id"], docs["text"]) == dirty["key"], "left_anti")
