"""Find benchmark passages in training texts and drop the documents that carry too much of them.

Benchmark texts are cut into windows of consecutive words.  The distinct
windows travel to the executors as a hash set keyed by their first words; each
position of a training text is looked up in it, and a hit counts only if the
whole window stands there word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtat.llm.text import let, lower_ascii, number_rows, split_words
from labtat.operators.joins import BROADCAST_MAX_ROWS

WINDOW, KEY_WORDS, SHARE = 13, 3, 20
# Everything in ASCII but digits and lower-case letters separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text_col: str) -> Column:
    return split_words(lower_ascii(F.col(text_col)), GAP)


def _key(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *(F.get(words, at + k) for k in range(width)))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW, key_words: int = KEY_WORDS) -> DataFrame:
    """Distinct windows: ``key`` (a hash of the first ``key_words`` words), ``key_words``, ``passage`` (words) and the ``items`` that hold it.

    An item shorter than ``window`` words is one window; one without words has none.
    """
    cut = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(text_col).alias("words")) \
        .filter(F.size("words") > 0) \
        .select("item", F.explode(let(F.col("words"), lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - window, F.lit(0))),
            lambda i: F.slice(w, i + 1, window)))).alias("passage"))
    width = F.least(F.size("passage"), F.lit(key_words))
    keys = [F.when(width == k, _key(F.col("passage"), F.lit(0), k)) for k in range(1, key_words + 1)]
    return cut.groupBy("passage").agg(F.sort_array(F.collect_set("item")).alias("items")) \
              .select(F.coalesce(*keys).alias("key"), width.alias("key_words"), "passage", "items")


def _covered(spans: Column) -> Column:
    """Positions inside any of ``spans`` (structs of ``start`` and ``end``), each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("until"))
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["until"]), F.lit(0))).alias("n"),
        F.greatest(acc["until"], s["end"]).alias("until"))
    return F.aggregate(F.sort_array(spans), start, step, lambda acc: acc["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Per document id: ``n_words``, ``n_hit`` words, hit ``spans`` (word positions), ``items`` and ``contaminated``.

    A document is contaminated when at least one word in ``SHARE`` lies inside a
    benchmark window.  Null texts have no words.  Rows that share an id are judged
    together as one document of as many words as the longest; an empty benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark, text_col=text_col, window=window)
    small = windows.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    if not small:  # shuffled by whole windows, as a common opening would gather in one task
        windows = benchmark_windows(benchmark, text_col=text_col, window=window, key_words=window)
    widths = [r[0] for r in windows.select("key_words").distinct().collect()] or [KEY_WORDS]  # one per length of a key
    texts = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
    places = lambda words: let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 1, F.lit(0))),
        lambda i: F.struct(i.alias("at"), F.array(*(_key(w, i, k) for k in widths)).alias("keys"))))
    if len(widths) == 1:
        places = lambda words: let(words, lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 1, F.lit(0))),
            lambda i: F.struct(i.alias("at"), _key(w, i, widths[0]).alias("key"))))
    looked_up = texts.select("id", "words", F.inline(places(F.col("words"))))
    if len(widths) > 1:
        looked_up = looked_up.select("id", "words", "at", F.explode("keys").alias("key"))
    same = F.slice("words", F.col("at") + 1, F.size("passage")) == F.col("passage")
    if small:
        found = looked_up.join(F.broadcast(windows), (looked_up["key"] == windows["key"]) & same, "left")
    else:  # an inner join lets Spark filter positions before it moves them; texts without a hit are added after it
        ahead = looked_up.select("id", F.size("words").alias("size"), "at", "key",
                                 F.slice("words", F.col("at") + 1, window).alias("next"))
        same = F.slice("next", F.lit(1), F.size("passage")) == F.col("passage")
        found = ahead.join(windows, (ahead["key"] == windows["key"]) & same) \
            .select("id", "size", "at", "passage", "items") \
            .unionByName(texts.select("id", F.size("words").alias("size"), F.lit(0).alias("at")), allowMissingColumns=True)
    size = F.size("words") if small else F.col("size")
    hit = F.col("passage").isNotNull()
    span = F.when(hit, F.struct(F.col("at").alias("start"), (F.col("at") + F.size("passage")).alias("end")))
    return found.filter(hit | (F.col("at") == 0)) \
        .select("id", size.alias("n_words"), span.alias("span"), "items") \
        .groupBy("id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"),
                           F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")) \
        .withColumn("n_hit", _covered(F.col("spans")).cast("long")) \
        .select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items",
                ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that :func:`contamination` marks, each row judged alone; all others stay unchanged."""
    rows = number_rows(docs)
    texts = rows.select("row_key", F.col("row")[text_col].alias("text"))
    marked = contamination(texts, benchmark, "row_key").filter("contaminated").select("row_key")
    return rows.join(marked, "row_key", "left_anti").select("row.*")
