"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright statements and equivalent spellings
don't change what a licence says, so they are levelled before hashing; in whole
texts, so are titles, named holders and the advice on how to apply a licence.
Whole texts, and each of their lines for notices inside longer texts, are joined
by digest with the known licences.  The longer ones are in ``license_texts``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.llm.rows import row_key

PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Texts and notices of common licences by SPDX name.
KNOWN = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies. {NO_WARRANTY}"),
    ("0BSD", f"{PERMISSION}. {NO_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)
#: Spellings that count as the same, as regular expression and replacement.
SPELLINGS = ((r"licen[cs]e", "license"), (r"and/or|&", " and "), (r"https://", "http://"), (r"\bcopyright holders?", "copyright holder"),
             (r"\b(?:version|v\.?) ?(?=[0-9])", "version "))

#: A copyright statement at the start of a line or after a title, up to where the line goes on with terms.
COPYRIGHT = (
    r"(?m)(?:^|(?<=license|\(mit\)))[^\p{L}\p{N}©\n]*+(?:copyright[^\p{L}\p{N}©\n]*+(?:c\b|©|[0-9])|c\b[^\p{L}\p{N}\n]*+[0-9]{4}|©)"
    r"(?:(?!\b(?:(?:licensed|released|distributed|available) under|permission (?:is hereby|to use)|redistribution and use"
    r"|this (?:work|source|software|program|library|file|project|code|package)\b)|(?<=\. )(?:this|these|you|use|see|subject|everyone)\b)[^\n])*+")
#: What may differ between copies of one licence, in the canonical form of a whole text, and its replacement.
SAME_TEXT = (
    (r"^(?:license )?(?:the )?(?:(?:new |modified |revised |simplified )?(?:mit|expat|x11|isc|0bsd|bsd|(?:bsd )?(?:zero|two|three|[023]) clause(?: bsd)?)"
     r"(?: new or revised| new| revised| modified| simplified)? license(?: (?:mit|expat|x11|isc|0bsd))?"
     r"|apache license version 2 0 january 2004(?: http www apache org licenses)?|mozilla public license version [0-9] [0-9]"
     r"|gnu (?:lesser |library )?general public license version [0-9 ]+(?:[0-9]+ )?(?:february|june) [0-9]{4}) ", ""),
    (r"(neither the names? of |software is provided by |in no event shall ).{1,150}?( nor the names of | as is | be liable )", "$1holder$2"),
    (r" [1-3] (?=redistributions (?:of source|in binary)|neither the name)", " "),
    (r"gnu library general public", "gnu lesser general public"),
    (r"(?:^| )(?:675 mass ave cambridge|59 temple place[a-z0-9 ]{0,12} boston|51 franklin st(?:reet)? fifth floor boston) ma [0-9 ]{5,10} usa", ""),
    (r"(?: end of terms and conditions)?(?: appendix)? how to apply (?:these terms|the apache license) to your .{0,6000}"
     r"(?:limitations under the license|instead of this license|why not lgpl html|that s all there is to it)$| end of terms and conditions$", ""),
)


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form, without copyright statements and empty lines."""
    levelled = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\r\n?", "\n")
    for pattern, same in SPELLINGS:
        levelled = F.regexp_replace(levelled, pattern, same)
    plain = F.regexp_replace(F.regexp_replace(levelled, COPYRIGHT, " "), r"[^\p{L}\p{N}©\n]+", " ")
    lines = F.transform(F.split(plain, "\n", -1), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & (line != "all rights reserved"))


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text in which all copies of a licence are the same."""
    whole = F.array_join(lines, " ")
    for pattern, same in SAME_TEXT:
        whole = F.regexp_replace(whole, pattern, same)
    return F.trim(whole)


def full_texts() -> tuple[tuple[str, str], ...]:
    """SPDX name and text of the licences in ``license_texts``."""
    folder = files("torquelens.llm").joinpath("license_texts")
    return tuple((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name))


def known_licenses(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``license`` and ``digest`` of (name, text) pairs, by default all known here: as a whole text and as a single line."""
    named = spark.createDataFrame(list(KNOWN + full_texts() if texts is None else texts), "license string, text string")
    lines = named.select("license", canonical_lines(F.col("text")).alias("lines"))
    forms = F.array(canonical_text(F.col("lines")), F.array_join("lines", " "))
    return lines.select("license", F.explode(forms).alias("form")).select("license", F.sha2("form", 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text_license``, that of the whole text or null, and ``notices``, sorted names found in single lines.

    A null or empty text has no licence.  Of several names with one digest the first counts for the whole text.
    """
    row = row_key(docs)
    lines = docs.select(row.alias("row"), canonical_lines(F.col(text)).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), F.sha2(canonical_text(F.col("lines")), 256).alias("digest"))
    single = F.transform(F.array_distinct("lines"), lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest")))
    hits = (lines.where(F.size("lines") > 0).select("row", F.explode(F.concat(F.array(whole), single)).alias("part")).select("row", "part.*")
            .join(known, "digest").groupBy("row")
            .agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                 F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")))
    kept = [c for c in docs.columns if c.lower() not in ("text_license", "notices")]
    named = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).join(hits, "row", "left")
    return named.select(*(F.col("doc")[c].alias(c) for c in kept), "text_license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
