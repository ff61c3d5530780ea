"""Document fingerprints that survive edits: content-defined chunks and their digests.

A rolling gear hash over the last 32 bytes decides where a chunk ends, so an
insertion moves boundaries only next to it and all later chunks keep their
digests.  The condition is strict below the usual length and loose beyond it,
which keeps lengths close together.  A fingerprint lists the distinct chunks of
the whole text with their lengths; the share of one text found in another is
the summed length of the chunks they have in common.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from torquelens.llm.arrow import add_columns

LEAST, USUAL, MOST = 24, 64, 256
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint32)
#: The highest bits depend on all 32 bytes.  One position in 128 meets STRICT, one in 32 LOOSE.
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
#: Bytes hashed at once, to bound memory for very long texts.
BLOCK = 4_000_000
#: Hex digits of a digest, and of digest and length together.
DIGEST, RECORD = 12, 14


def boundaries(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    strict, loose = [], []
    values = np.frombuffer(data, np.uint8)
    for start in range(0, len(data), BLOCK):
        first = max(0, start - 31)
        h = GEAR[values[first:start + BLOCK]]
        for n in (1, 2, 4, 8, 16):
            h[n:] += h[:-n] << np.uint32(n)
        h = h[start - first:]
        at = np.flatnonzero((h & LOOSE) == 0)
        loose += (at + start + 1).tolist()
        strict += (at[(h[at] & STRICT) == 0] + start + 1).tolist()
    cuts, begin, end = [], 0, len(data)
    while end - begin > LEAST:
        i = bisect_left(strict, begin + LEAST)
        cut = strict[i] if i < len(strict) else end
        if cut > begin + USUAL:
            i = bisect_left(loose, begin + USUAL)
            cut = min(loose[i] if i < len(loose) else end, begin + MOST, end)
        cuts.append(cut)
        begin = cut
    return cuts + [end] * (begin < end)


def fingerprint(text: str | None) -> str:
    """The distinct chunks of ``text``, each as digest and length in hex, in order of digest; "" for null or empty."""
    data = (text or "").encode()
    begin, chunks = 0, set()
    for end in boundaries(data):
        chunks.add(f"{xxhash.xxh3_64_intdigest(data[begin:end]) >> 16:012x}{end - begin - 1:02x}")
        begin = end
    return "".join(sorted(chunks))


def contained(one: str, other: str) -> float:
    """Share of the text behind ``one`` that is found in the other's, from fingerprints alone.

    An empty text is wholly contained in an empty one, and in no other.
    """
    if not one or not other:
        return float(one == other)
    mine = {one[i:i + RECORD] for i in range(0, len(one), RECORD)}
    theirs = {other[i:i + RECORD] for i in range(0, len(other), RECORD)}
    size = lambda chunks: sum(int(c[DIGEST:], 16) + 1 for c in chunks)
    return size(mine & theirs) / size(mine)


def fingerprint_texts(df: DataFrame, texts: dict[str, str], contained_in: dict[str, tuple[str, str]] | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Fingerprint text columns: ``texts`` maps each to its fingerprint column.

    ``contained_in`` maps further columns to pairs of text columns: how much of
    the first is contained in the second.  A text that occurs more than once
    among neighbouring rows is chunked once.
    """
    pairs = contained_in or {}
    inputs = list(texts)

    def compute(*columns: list) -> list[tuple]:
        known = {t: fingerprint(t) for column in columns for t in set(column)}
        out = []
        for row in zip(*columns, strict=True):
            prints = [known[t] for t in row]
            out.append((*prints, *(contained(prints[inputs.index(a)], prints[inputs.index(b)]) for a, b in pairs.values())))
        return out

    return add_columns(df, inputs, compute, [*(StructField(c, StringType()) for c in texts.values()),
                                             *(StructField(c, DoubleType()) for c in pairs)], keep)
