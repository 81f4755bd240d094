"""Operators that compare whole corpora, held against plain restatements; all texts are made up for these tests."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from labtat.llm import suffixes
from labtat.llm.language_id import visible_text
from labtat.llm.manifest import fold, leaf, merkle_proofs
from labtat.llm.secrets import find_candidates
from labtat.llm.spelling import count_words, spelling_forms
from labtat.llm.suffixes import COVERS, drop_repeats
from pyspark.sql import functions as F


# ---- repeated passages

@pytest.mark.parametrize("modulus", COVERS)
def test_covers_hold_every_difference(modulus):
    assert {(a - b) % modulus for a in COVERS[modulus] for b in COVERS[modulus]} == set(range(modulus))


def _without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    gone = [{i + k for i in range(len(t) - length + 1) if starts[t[i:i + length]] > 1 for k in range(length)} for t in texts]
    return [bytes(b for i, b in enumerate(t) if i not in g) for t, g in zip(texts, gone)]


@pytest.mark.parametrize("length,block", [(200, 8 << 20), (40, 3000), (20, 500)])
def test_repeated_passages_go_to_the_byte(spark, monkeypatch, length, block):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", block)
    monkeypatch.setattr(suffixes, "SHARD_NAMES", block)
    pick = random.Random(length)
    passages = ["".join(pick.choice("abcdé ") for _ in range(3 * length)) for _ in range(6)]
    texts = [None, "", "x" * 5 * length, passages[0], passages[0], "é" * (length // 2)]
    for _ in range(60):
        start, noise = pick.randrange(3 * length), "".join(pick.choice("abc") for _ in range(pick.randrange(length)))
        texts.append(noise + pick.choice(passages)[start:start + pick.randrange(1, 2 * length)] + noise[::-1])
    rows = [(i % 50 or None, i, t) for i, t in enumerate(texts)]  # ids repeat and lack
    docs = spark.createDataFrame(rows, "doc_id long, block int, text string")
    found = drop_repeats(docs.withColumn("doc_id", F.struct("doc_id", "block")), length=length).collect()
    plain = [(t or "").encode() for t in texts]
    assert {r["doc_id"]["block"]: bytes(r["kept"]) for r in found} == dict(enumerate(_without_repeats(plain, length)))
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in found)
    assert drop_repeats(docs.limit(0), length=length).count() == 0


# ---- spelling variants

def test_spelling_forms_match_a_search_of_all_pairs(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(5, 8))) for _ in range(150)} | {"a" * 300, "a" * 301, "wörter"}
    counts = {w: pick.choice((3, 3, 5, 6, 12, 24, 50)) for w in words}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    docs = spark.createDataFrame([(text.replace("a", "A"), 1), (None, 2), ("", 3), ("once twice twice abcd abcd abcd", 4)], "text string, n int")

    def near(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(long) == len(short):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    want, form = {}, {}
    for w in counts:
        others = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        form[w] = others[0] if others and counts[others[0]] >= 2 * counts[w] else None
        want[w] = [form[w], None, counts[w], len(others), counts.get(form[w])]
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        want[w][1] = root
    assert {r["word"]: list(r)[1:] for r in spelling_forms(count_words(docs)).collect()} == want
    assert spelling_forms(count_words(docs.limit(0))).count() == 0


# ---- manifest

def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_matches_trees_built_by_hand(spark):
    sizes = {None: 1, "de": 8, "en": 4700, "fr": 9, "": 65, **{f"l{i}": 1 for i in range(6)}}
    rows = [(i if i % 7 else None, lang, f"{lang}{i // 2}", "clash") for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, levels string").withColumn("leaf", leaf(F.col("doc_id"), F.col("text")))
    found = merkle_proofs(docs).withColumn("folded", fold(F.col("leaf"), F.col("proof"))) \
        .withColumn("false", fold(leaf(F.col("doc_id"), F.lit("other")), F.col("proof"))).collect()
    assert len(found) == len(rows)
    leaves = defaultdict(list)
    for i, lang, text, _ in rows:
        parts = ("-" if i is None else f"{len(str(i))}:{i}", f"{len(text)}:{text}")
        leaves[lang].append((i is not None, i or 0, _hash(*parts)))
    roots = {lang: _root([x[2] for x in sorted(each)]) for lang, each in leaves.items()}
    top = _root([roots[lang] for lang in sorted(roots, key=lambda x: (x is not None, x or ""))])
    assert all(r["group_root"] == roots[r["lang"]] and r["root"] == r["folded"] == top != r["false"] for r in found)
    assert merkle_proofs(docs.limit(0)).count() == 0


# ---- near duplicates and long runs


@pytest.mark.parametrize("read,piece", [(visible_text, "<nav>"), (visible_text, "<!--"), (visible_text, "<"), (visible_text, "&a"),
                                        (find_candidates, "eyJ"), (find_candidates, "a+"), (find_candidates, "token ")])
def test_a_megabyte_of_one_piece_is_read_in_a_second(read, piece):
    start = time.thread_time()
    read(piece * (1_000_000 // len(piece)))
    assert time.thread_time() - start < 2  # a second, on a machine half as fast


def test_visible_text_hides_what_one_pattern_would():
    hidden = re.compile(r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
    pick = random.Random(3)
    pieces = ["<nav>", "</nav >", "<!--", "-->", "<p>", "a < b", "&amp;", "text ", "<Script x>", "</script>", ">", "<navy>", "&", "<!-->"]
    for _ in range(3000):
        page = "".join(pick.choice(pieces) for _ in range(pick.randrange(12)))
        assert visible_text(page) == hidden.sub(" ", page), page
