"""Plain single-process versions of the operators, for comparison."""

import hashlib
import math
import re
import zlib
from collections import Counter

SPACE = "\x20\x09-\x0D"
BASE = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def base_spans(text):
    """(start, rank, end) of the plain credentials."""
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in pattern.finditer(text or ""):
            long_enough = {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20,
                           "hex": lambda: len(m[0]) >= 24}[kind]()
            if long_enough:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def base_digest(text):
    names = list(BASE)
    listed = ",".join(f"{names[r]}:{s}:{e}" for s, r, e in base_spans(text))
    return hashlib.sha256(listed.encode()).hexdigest()


def quality_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def shingles(text, size=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(f"[^{SPACE}]+", low)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def near_groups(docs, percent=85):
    """{doc_id: (set size, smallest id reachable)} by comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    common = Counter((i, j) for ids in holders.values() for i in ids for j in ids if i < j)
    for (i, j), n in common.items():
        if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def crc_of_ids(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def periodic_runs(words, min_words=24, min_periods=3):
    """(start, length, period) of all runs, by trying every period at every place."""
    smallest = {}
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(min_words, min_periods * period):
                smallest.setdefault((i, length), period)
            i = end + 1
    return sorted(((i, n, p) for (i, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def ranked(docs, query, k=10):
    """(doc_id, score) of the best documents, by scoring each of them."""
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(term.findall((t or "").translate(low)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    scored = []
    for i, c in counts:
        m = 25 + 75 * sum(c.values()) * len(counts) // total
        scored.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in term.findall(query.translate(low)) if t in c), i))
    return [(i, -s) for s, i in sorted(scored)[:k] if s < 0]
