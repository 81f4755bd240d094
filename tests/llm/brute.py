"""Plain restatements of what the text jobs return, one text at a time, for comparison."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from xxhash import xxh64_intdigest

UPPER = {c: c + 32 for c in range(65, 91)}
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def letter_words(text: str | None) -> list[str]:
    return re.findall(LETTERS, (text or "").translate(UPPER))


def word_counts(text: str | None) -> dict:
    words = blank_words(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if blank_words(line)]
    n = len(words)
    return {"n_words": n, "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(repeated),
            "base_failed": n < 50 or 100 * len(repeated) > 50 * n}


def word_scores(texts: dict[int, str | None]) -> dict[int, dict]:
    """Add-one scores of single words, learned from ids whose checksum leaves no 2 by 7."""
    tokens = {i: [w.translate(UPPER) for w in blank_words(t)] + ["\n"] for i, t in texts.items()}
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    seen = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    n, v = sum(seen.values()), len(seen)
    return {i: {"held_out": held_out[i], "n_tokens": len(ws), "n_known": sum(w in seen for w in ws), "train_tokens": n,
                "base_score": sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in ws)} for i, ws in tokens.items()}


def license_families(text: str | None) -> dict:
    words = letter_words(text)
    phrases = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by",
               ("mit", "license"): "mit"}
    places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
    starts = [i for i, _ in places]
    return {"n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted({label for _, label in places}))}


def shortest_match(pattern: str) -> str:
    """A text that ``pattern`` matches: first alternatives, fewest repeats; text that it wants before itself comes first."""
    def spell(part) -> str:
        out = ""
        for op, arg in part:
            match str(op):
                case "LITERAL": out += chr(arg)
                case "NOT_LITERAL": out += "x"
                case "IN": out += chr(arg[0][1] if str(arg[0][0]) == "LITERAL" else arg[0][1][0])
                case "BRANCH": out += spell(arg[1][0])
                case "SUBPATTERN": out += spell(arg[3])
                case "MAX_REPEAT": out += spell(arg[2]) * arg[0]
                case "ASSERT": out += spell(arg[1]) if arg[0] < 0 else ""
        return out
    return spell(re._parser.parse(pattern))


def certain_secrets(text: str | None) -> dict:
    kinds = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                                   re.I | re.A), 2, 8),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    count = Counter(kind for _, _, kind, _ in spans)
    return {**{f"n_{kind}": count[kind] for kind in kinds},
            "base_sha256": sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)))}


def benchmark_hits(text: str | None, items: list[tuple[int, str | None]], window: int = 13) -> dict:
    words = letter_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = letter_words(item_text)
        for a in range(max(1, len(own) - window + 1) if own else 0):
            passage = own[a:a + window]
            for i in range(len(words) - len(passage) + 1):
                if words[i:i + len(passage)] == passage:
                    hit.update(range(i, i + len(passage)))
                    found.add(str(item))
    return {"n_words": len(words), "n_hit": len(hit), "n_items": len(found), "items_sha256": sha(",".join(sorted(found))),
            "contaminated": len(hit) > 0 and 20 * len(hit) >= len(words)}


def similarity_print(text: str | None) -> int:
    words = [w.translate(UPPER) for w in blank_words(text)]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def print_groups(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Smallest id that a chain of fingerprints within ``radius`` bits reaches."""
    left, groups = set(prints), {}
    while left:
        first = min(left)
        edge = {first}
        while edge:
            left -= edge
            groups.update(dict.fromkeys(edge, first))
            edge = {b for b in left if any((prints[a] ^ prints[b]).bit_count() <= radius for a in edge)}
    return groups


RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def url_verdict(url: str | None) -> dict:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(UPPER)
    fits = [h + p for h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits, key=len, default=None)
    verdict = next((v for (h, p), v in RULES.items() if h + p == rule), "allow")
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}
