"""Plain Python versions of the operators' results, to compare with on small tables."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import xxhash


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def passages(docs: list[tuple], items: list[tuple], length: int = 10) -> dict:
    """(n_words, n_hit, item ids) of each document."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(length, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc] = len(w), len(hit), sorted("" if i is None else str(i) for i in found)
    return out


def simhash(text: str | None, shingle: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42) for i in range(max(len(words) - shingle + 1, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, radius: int = 4) -> dict:
    """Smallest id reachable from each id."""
    low = {}
    by_print = defaultdict(list)
    for doc, p in prints.items():
        by_print[p].append(doc)
    distinct, seen = list(by_print), set()
    for start in distinct:
        if start in seen:
            continue
        group, todo = [], [start]
        seen.add(start)
        while todo:
            p = todo.pop()
            group.append(p)
            near = [q for q in distinct if q not in seen and (p ^ q).bit_count() <= radius]
            seen.update(near)
            todo += near
        ids = [d for p in group for d in by_print[p]]
        low |= dict.fromkeys(ids, min(ids))
    return low


def personal_data(text: str | None) -> list[tuple]:
    """E-mail, IP, card and phone matches by kind, then start."""
    text, out = text or "", []

    def luhn(d: str) -> bool:
        double = [int(x) * 2 for x in d[-2::-2]]
        return (sum(int(x) for x in d[-1::-2]) + sum(x - 9 if x > 9 else x for x in double)) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    for kind, (pattern, right) in tests.items():
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if right(m[0])]
    return out


def credentials(text: str | None) -> list[tuple]:
    """Assigned secrets, access keys and long hex strings by start, then kind."""
    text, out = text or "", []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    tests = ((assign, lambda m: len(m[2]) >= 12), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), (r"[0-9a-f]+", lambda m: len(m[0]) >= 16))
    for rank, (kind, (pattern, right)) in enumerate(zip(("assign", "access", "hex"), tests)):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.ASCII) if right(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(out)]


def spans(found: list[tuple]) -> str:
    return ",".join(":".join(map(str, s)) for s in found)


def conversation(turns: list[tuple]) -> tuple:
    """Number of turns, digest of all turns, characters and digest of what assistants say."""
    turns = [(r or "", t or "") for r, t in turns]
    said = "".join(t for r, t in turns if r == "assistant")
    return len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), digest(said)


def without_repeats(docs: list[tuple], length: int = 20) -> dict:
    """Words kept of each document, going by id, then start."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        out[doc] = b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return out


def alignment(a: list[tuple], b: list[tuple]) -> tuple[str, list[tuple]]:
    """Groups as text and links, of tokens as (id, bytes)."""
    spans = []
    for side in (a, b):
        at = 0
        spans.append([(at := at + size, at - size, i) for i, size in side])
    links = [(x, y) for end_a, begin_a, x in spans[0] for end_b, begin_b, y in spans[1] if begin_a < end_b and begin_b < end_a]
    groups, last = [], 0
    for end in sorted({s[0] for s in spans[0]} & {s[0] for s in spans[1]}):
        groups.append("|".join(",".join(str(i) for e, _, i in side if last < e <= end) for side in spans))
        last = end
    return ";".join(groups), links
