"""Language of web pages from several kinds of evidence.

A letter-triple model gives the likelihood of the visible text.  The page's
declared language adds a factor learned from how declarations go with texts,
and the host adds a prior: language shares of the host, smoothed by those of its
address suffix, and these by all pages.  Bayes' rule joins the three.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtat.llm.url_rules import url_host
from labtat.session import checkpoint_root

SAMPLE_ROWS = 4000  # labelled texts that the letter model is fitted on, about, in equal parts per language
LEAST_ROWS = 20  # texts drawn of each language, about, however many languages there are
SLOTS = 1 << 15
SMOOTHING = 0.5
PRIOR_PAGES = 10.0  # weight of the wider group's shares, in pages
# Letter triples overlap and repeat, so a text is worth this many of them at most.
TEXT_WEIGHT = 40.0
_MARK = re.compile(r"(?i)<(?:(script|style|nav|footer)\b)?|&#?\w+;")
_ENTITY = re.compile(r"&#?\w+;")
_CLOSE = re.compile(r"(?i)</(script|style|nav|footer)\s*>")


def visible_text(html: str) -> str:
    """The text outside tags, comments, scripts, styles, menus and footers.

    Where each kind of mark ends for the last time is known beforehand, so an
    unclosed one costs no search, and the time grows with the page alone.
    """
    closes: dict[str, list[tuple[int, int]]] = {}
    for m in _CLOSE.finditer(html):
        closes.setdefault(m[1].lower(), []).append(m.span())
    last_tag, last_comment = html.rfind(">"), html.rfind("-->")  # all marks but entities end with the former
    out, at = [], 0
    while m := _MARK.search(html, at):
        start, end = m.span()
        if m[0][0] == "<":
            if start > last_tag:
                break
            spans = closes.get((m[1] or "").lower(), [])
            close = bisect_left(spans, (end, 0))
            if close < len(spans):
                end = spans[close][1]
            elif html.startswith("<!--", start) and last_comment >= start + 4:
                end = html.index("-->", start + 4) + 3
            else:
                end = html.index(">", start) + 1
        out += html[at:start], " "
        at = end
    return "".join([*out, _ENTITY.sub(" ", html[at:])])


def triple_slots(text: str) -> np.ndarray:
    """Hash slot of every three neighbouring characters of the lower-cased text, blanks merged."""
    codes = np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le"), "<u4").astype("u8")
    if len(codes) < 3:
        return np.zeros(0, int)
    mixed = (codes[:-2] * 0x9E3779B1 + codes[1:-1]) * 0x85EBCA77 + codes[2:]
    return ((mixed ^ (mixed >> np.uint64(15))) % SLOTS).astype(int)


def fit_triples(texts: DataFrame, text_col: str = "text", lang_col: str = "lang",
                sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Log probability of each slot per language, from a random sample of about ``sample_rows`` texts.

    Each language is drawn on its own, so a rare one is known in a table of any size.
    """
    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.bincount(triple_slots(t), minlength=SLOTS) for t in rows["text"])
        return pd.DataFrame({"lang": [key[0]], "counts": [counts]})

    labelled = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = max(LEAST_ROWS, sample_rows / max(len(sizes), 1))
    sample = labelled.sampleBy("lang", {lang: min(1.0, share / n) for lang, n in sizes.items()}, seed=7)
    rows = sample.groupBy("lang").applyInPandas(count, "lang string, counts array<long>").collect()
    smoothed = {r["lang"]: np.array(r["counts"]) + SMOOTHING for r in rows}
    return {lang: np.log(c / c.sum()) for lang, c in sorted(smoothed.items())}


def identify_languages(pages: DataFrame, model: dict[str, np.ndarray], id_col: str = "page_id",
                       url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``lang``, ``probability``, ``text_lang`` and ``declared`` for every row of ``pages``.

    Null or textless pages are judged by declaration and host alone, and ties go
    to the first language by name.  Null addresses share one nameless host.  A
    ``model`` without languages, as from an empty table, leaves all but ``declared`` null.
    """
    checkpoint_root(pages.sparkSession)
    langs, table = list(model), np.array(list(model.values()))
    first_tag = F.regexp_extract(F.col(html_col), r"(?is)\A.*?<html\b([^>]*)", 1)
    declared = F.lower(F.regexp_extract(first_tag, r"(?i)\blang\s*=\s*[\"']?([a-z]+)", 1))
    if not langs:
        unknown = lambda kind, name: F.lit(None).cast(kind).alias(name)
        return pages.select(F.col(id_col), unknown("string", "lang"), unknown("double", "probability"),
                            unknown("string", "text_lang"), F.nullif(declared, F.lit("")).alias("declared"))

    @F.pandas_udf("array<double>")
    def likelihood(htmls: pd.Series) -> pd.Series:
        out = []
        for html in htmls:
            slots = triple_slots(visible_text(html or ""))
            mean = table[:, slots].mean(axis=1) if len(slots) else np.zeros(len(langs))
            score = np.exp((mean - mean.max()) * min(len(slots), TEXT_WEIGHT))
            out.append(score / score.sum())
        return pd.Series(out)

    host = url_host(F.col(url_col))
    seen = pages.select(F.col(id_col).alias("id"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
                        F.coalesce(declared, F.lit("")).alias("declared"),
                        likelihood(F.col(html_col)).alias("text")).checkpoint()
    k = range(len(langs))
    sums = lambda *keys: seen.groupBy(*keys).agg(*(F.sum(F.col("text")[i]).alias(f"n{i}") for i in k))
    array = lambda f: F.array(*(f(i) for i in k))
    size = sum((F.col(f"n{i}") for i in k), F.lit(0.0))
    share = lambda wider: array(lambda i: (F.col(f"n{i}") + PRIOR_PAGES * wider(i)) / (size + PRIOR_PAGES))
    whole = sums().select(share(lambda i: F.lit(1 / len(langs))).alias("p")).first()["p"]  # one row
    whole = [p if p is not None else 1 / len(langs) for p in whole]
    suffixes = sums("suffix").select("suffix", share(lambda i: F.lit(whole[i])).alias("by_suffix"))
    hosts = sums("suffix", "host").join(suffixes, "suffix") \
        .select("host", share(lambda i: F.col("by_suffix")[i]).alias("prior"))
    # How much likelier a declaration is on pages of each language than on all pages.
    factors = sums("declared").select("declared", F.when(F.col("declared") == "", array(lambda i: F.lit(1.0))).otherwise(
        array(lambda i: (F.col(f"n{i}") + whole[i]) / (size + 1) / whole[i])).alias("factor"))
    joint = array(lambda i: F.col("text")[i] * F.col("prior")[i] * F.col("factor")[i] + 1e-300)
    name = F.array(*map(F.lit, langs))
    best = lambda p: F.get(name, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return seen.join(hosts, "host").join(factors, "declared").withColumn("joint", joint).select(
        F.col("id").alias(id_col), best(F.col("joint")).alias("lang"),
        (F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        best(F.col("text")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))
