"""Rule-based quality filter whose thresholds follow each language and source.

Fixed rules reject the hopeless cases.  For the rest, mergeable quantile
sketches of a few text measures show what is usual for a language and source;
a text far above that on any measure is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtat.llm.text import let, split_words
from labtat.operators.joins import broadcast_if_small
from labtat.session import checkpoint_root

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# Measures per text, and the least spread that counts as usual for each.
MEASURES = {"word_length": 0.5, "symbols": 0.05, "marks": 0.1, "capitals": 0.03, "repeats": 0.1, "copied_lines": 0.1}
SPREADS = 4.0  # allowed distance above the upper quartile, in interquartile ranges
WIDER_ROWS = 200  # a group's limits lean towards those of its language, and these to all rows', as if by so many rows


def repeated_words(words: Column) -> Column:
    """Words inside any three-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hash within one text, where a chance match of
    different windows is out of practical reach.
    """
    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                                   lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    count = lambda places: F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda acc, at: F.struct((acc["n"] + at + 3 - F.greatest(at, acc["until"])).alias("n"), (at + 3).alias("until")),
        lambda acc: acc["n"])
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    twice = lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: (
        F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["at"]))
    # Most texts repeat nothing, which a count of distinct hashes settles.
    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(count(let(placed(h), twice))))))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with a struct ``m`` of word counts and the ``MEASURES``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    counted_lines = let(lines, lambda l: F.struct(F.size(l).alias("n"), F.size(F.array_distinct(l)).alias("different")))
    counted = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.withColumns({
        "c": counted, "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "lines": counted_lines, "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"\p{Punct}"))}).drop(text_col)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Word counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null texts have no words and fail.  Null languages and sources form groups of
    their own.  Rows are judged alone against their group's limits, so repeated
    rows get equal results; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    counted = text_measures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                        F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                                        F.coalesce(F.col(source_col), F.lit("")).alias("source")))
    n = F.greatest(F.col("c.n_words"), F.lit(1)).cast("double")
    letters = F.greatest(F.col("c.word_chars"), F.lit(1)).cast("double")
    copied = F.col("lines.n") - F.col("lines.different")
    measured = counted.select(
        "id", "lang", "source", "c.*", "n_symbols", copied.cast("long").alias("n_dup_lines"),
        (letters / n).alias("word_length"), (F.col("n_symbols") / n).alias("symbols"), (F.col("n_marks") / n).alias("marks"),
        (F.col("n_capitals") / letters).alias("capitals"), (F.col("c.n_repeat_words") / n).alias("repeats"),
        (copied / F.greatest("lines.n", F.lit(1))).alias("copied_lines")) \
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))) \
        .checkpoint()  # a few numbers per text, read for the sketches and again for the verdicts
    limits = usual_limits(measured.filter(~F.col("base_failed")))
    within = F.lit(True)
    for name in MEASURES:
        within &= F.coalesce(F.col(name) <= F.col(f"limit_{name}"), F.lit(True))
    return measured.join(broadcast_if_small(limits), ["lang", "source"], "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & within).alias("kept"))


def usual_limits(measured: DataFrame) -> DataFrame:
    """Per language and source, the largest usual value ``limit_<measure>`` of each measure.

    One pass builds a sketch per group; the sketches then merge into those of the
    languages and of the whole table.  The fewer rows a group has, the more its limits follow the wider ones.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = lambda keys: groups.groupBy(*keys).agg(
        F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
        at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        limit = lambda m, least: at(m, 0.75) + SPREADS * F.greatest(at(m, 0.75) - at(m, 0.25), F.lit(least))
        return sketches.select(*keys, F.struct("n", *(limit(m, s).alias(m) for m, s in MEASURES.items())).alias(name))

    whole = limits(merged([]).filter("n > 0"), [], "whole")
    joined = limits(groups, ["lang", "source"], "own").join(limits(merged(["lang"]), ["lang"], "by_lang"), "lang") \
                                                      .join(F.broadcast(whole))  # one row
    lean = lambda name, m, wider: (F.col(f"{name}.n") * F.col(f"{name}.{m}") + WIDER_ROWS * wider) / (F.col(f"{name}.n") + WIDER_ROWS)
    return joined.select("lang", "source", *(lean("own", m, lean("by_lang", m, F.col(f"whole.{m}"))).alias(f"limit_{m}")
                                             for m in MEASURES))
