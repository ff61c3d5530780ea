"""Main text of web pages by inference on the tree of their elements.

Every block element is either content or not.  How likely it is depends on
what can be seen of it (class names, share of link text, length) and on its
parent's state: a paragraph is content where its parent is, an article anywhere.
Both kinds of potentials are counts from labelled pages.
One sum-product pass up the tree and one down give each element's probability
given the whole page, and the text of the likely ones is the page's main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from torquelens.llm.arrow import add_columns

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as such.
HIDDEN = frozenset("head script style template noscript iframe object svg math canvas textarea select datalist".split())
#: A start tag of the key closes an open element of the values.
BLOCKS = "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head", "p"},
          **{tag: {"p"} for tag in BLOCKS.split()}}
#: A closed element is not looked for beyond these.
SCOPES = {"li": {"ul", "ol"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "dt": {"dl"}, "dd": {"dl"}}

#: Elements and words in class names or ids that mark page furniture, for labelling the training pages.
FURNITURE_TAGS = frozenset("nav header footer aside form button dialog menu".split()) | HIDDEN
FURNITURE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                            "footer form header menu modal nav navbar navigation newsletter notice notification pagination popup promo "
                            "promoted related reply replies sharing share sidebar social sponsor sponsored subscribe toolbar widget".split())
CONTENT_TAGS = frozenset({"article", "main"})
WORDS = re.compile(r"[a-z]+")
#: From how many characters on the length of an element's text counts.
LONG = 64


class Page(HTMLParser):
    """Block elements in page order, each with its parent, and the runs of text between their tags."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["#page"], [-1], [frozenset()]
        self.runs: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self.furniture, self.article = [False], [False]  # by names; in an element that marks an article
        self.open, self.links, self.parts, self.linked = [0], 0, [], 0
        self.opened = Counter()  # open elements by tag
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.runs.append((self.open[-1], text, self.linked))
            self.parts, self.linked = [], 0

    def _pop(self, tags: set[str] | frozenset[str], until: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, and all in it, unless one of ``until`` is nearer."""
        if not any(self.opened[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                self.opened.subtract(self.tags[i] for i in self.open[k:])
                del self.open[k:]
                return
            if tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_run()
        self.links = 0
        if tag in CLOSES:
            closes = CLOSES[tag]
            until = SCOPES.get(tag, frozenset()) | ({"li", "td", "th", "div", "article", "section", "body"} - closes)
            self._pop(closes, until)
        names = frozenset(w for k, v in attrs if k in ("class", "id", "role") and v for w in WORDS.findall(v.lower()))
        inside = self.article[self.open[-1]]
        # The header of an article holds its title.
        self.furniture.append(bool(names & FURNITURE_WORDS - ({"header"} if inside else set())))
        self.article.append(inside or tag in CONTENT_TAGS)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(names)
        if tag not in EMPTY:
            self.open.append(len(self.tags) - 1)
            self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self._end_run()
        self.links = 0
        self._pop({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data)

    def kinds(self) -> list[str]:
        """The tag of each element, told apart by whether its names speak of page furniture."""
        return [f"furniture {tag}" if furniture else tag for tag, furniture in zip(self.tags, self.furniture, strict=True)]

    def observed(self) -> list[list[str]]:
        """What the model sees of each element beside its kind."""
        sizes, linked = [0] * len(self.tags), [0] * len(self.tags)
        for node, text, in_links in self.runs:
            sizes[node] += len(text)
            linked[node] += in_links
        out = []
        for names, furniture, inside, size, links in zip(self.names, self.furniture, self.article, sizes, linked, strict=True):
            seen = [f"name {w}" for w in names if w != "header" or not inside]
            if size:
                seen.append(f"links {min(4 * links // size, 4)}")
            if size >= LONG:  # short paragraphs say nothing: an article may hold hundreds
                seen.append(f"length {min(size.bit_length() // 2, 5)}")
            if furniture:
                seen.append("named as furniture")
            out.append(seen)
        return out

    def labels(self) -> list[int | None]:
        """1 inside the element that the page marks as its article, without the furniture in there.

        On a page that marks none, only furniture is known (0) and the rest is None.
        """
        state = []
        for tag, parent, named in zip(self.tags, self.parents, self.furniture, strict=True):
            above = state[parent] if parent >= 0 else 0
            furniture = tag in FURNITURE_TAGS or named
            state.append(2 if above == 2 or furniture else 1 if above == 1 or tag in CONTENT_TAGS else 0)
        marked = 1 in state
        return [int(s == 1) if marked or s == 2 else None for s in state]


class TreeModel:
    """Potentials from counts; the states are 0 (other) and 1 (content)."""

    def __init__(self, counts: dict[str, tuple[int, int]], smoothing: float = 0.5) -> None:
        """``counts``: how often each observation was made of an element in either state.

        The keys "below 0" and "below 1" count elements by their parent's state,
        "below 0 p" and so on those of one kind (see ``Page.kinds``).
        """
        above = [counts.get(f"below {parent}", (0, 0)) for parent in (0, 1)]
        total = [above[0][s] + above[1][s] for s in (0, 1)]
        rate = lambda k, s: (counts[k][s] + smoothing) / (total[s] + 2 * smoothing)
        self.seen = {k: log(rate(k, 1)) - log(rate(k, 0)) for k in counts if not k.startswith("below")}
        self.usual = [(content + smoothing) / (other + content + 2 * smoothing) for other, content in above]
        self.below = {}
        for k, (other, content) in counts.items():
            if k.startswith("below ") and len(k) > len("below 0"):
                usual = self.usual[int(k[len("below ")])]
                self.below[k] = (content + smoothing * usual) / (other + content + smoothing)

    def share(self, parent: int, kind: str) -> float:
        """Share of content among elements of a kind below a parent in state ``parent``; that of all for an unknown kind."""
        return self.below.get(f"below {parent} {kind}", self.usual[parent])

    def marginals(self, page: Page) -> list[float]:
        """Probability of content for each element, given all that is seen of the page."""
        parents, n = page.parents, len(page.parents)
        steps = [(self.share(0, kind), self.share(1, kind)) for kind in page.kinds()]
        own = [min(max(sum(self.seen.get(k, 0.0) for k in seen), -30.0), 30.0) for seen in page.observed()]
        up, message = own[:], [0.0] * n  # log ratios
        for i in range(n - 1, 0, -1):  # children come after their parents
            low, high = steps[i]
            odds = exp(min(max(up[i], -30.0), 30.0))
            message[i] = log(1 - high + high * odds) - log(1 - low + low * odds)
            up[parents[i]] += message[i]
        belief = [0.0] * n
        belief[0] = up[0] + log(steps[0][0]) - log(1 - steps[0][0])
        for i in range(1, n):
            low, high = steps[i]
            odds = exp(min(max(belief[parents[i]] - message[i], -30.0), 30.0))
            belief[i] = up[i] + log(low + high * odds) - log(1 - low + (1 - high) * odds)
        return [1 / (1 + exp(-min(max(x, -30.0), 30.0))) for x in belief]

    def main_text(self, html: str | None) -> str:
        """Blocks of the likely elements, white space made single, two line breaks between blocks."""
        page = Page(html or "")
        if not page.runs:
            return ""
        likely = self.marginals(page)
        hidden = []
        for tag, parent in zip(page.tags, page.parents, strict=True):
            hidden.append(tag in HIDDEN or parent >= 0 and hidden[parent])
        return "\n\n".join(text for node, text, _ in page.runs if likely[node] >= 0.5 and not hidden[node])


def fit_tree_model(pages: DataFrame, html: str = "html", max_pages: int = 2000) -> TreeModel:
    """Count potentials on at most ``max_pages`` pages that mark their article and as many that don't.

    The latter only show what lies inside page furniture.  The pages are picked
    by a hash of their markup, so reruns agree.  Only the counts of distinct
    observations reach the driver.
    """
    marks = F.coalesce(F.lower(html).rlike("<(article|main)[ >]"), F.lit(False))
    hashed = F.xxhash64("html")
    read = pages.where(F.length(html) > 0).select(F.col(html).alias("html"), marks.alias("marked"))
    totals = {r["marked"]: r["count"] for r in read.groupBy("marked").count().collect()}

    def pick(marked: bool) -> DataFrame:
        # About twice as many by hash first, so that the exact cut sorts few pages.
        share = min(1.0, 2 * max_pages / totals[marked])
        return (read.where(F.col("marked") == marked).where(F.pmod(hashed, F.lit(1_000_003)) < int(share * 1_000_003) + 1)
                .orderBy(hashed).limit(max_pages).select("html"))

    picks = [pick(marked) for marked in sorted(totals)]
    if not picks:
        return TreeModel({})
    some = picks[0] if len(picks) == 1 else picks[0].unionAll(picks[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for html_text in batch.column(0).to_pylist():
                page = Page(html_text)
                states = page.labels()
                for state, parent, kind, what in zip(states, page.parents, page.kinds(), page.observed(), strict=True):
                    if state is not None:
                        above = f"below {states[parent] or 0 if parent >= 0 else 0}"
                        seen[state].update([*what, above, f"{above} {kind}"])
        keys = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({"key": keys, "other": [seen[0][k] for k in keys], "content": [seen[1][k] for k in keys]},
                                         pa.schema([("key", pa.string()), ("other", pa.int64()), ("content", pa.int64())]))

    counted = (some.mapInArrow(count, "key string, other long, content long").groupBy("key")
               .agg(F.sum("other").alias("other"), F.sum("content").alias("content")))
    # Rare class names and tags say little; leaving them out bounds what the driver gets.
    common = counted.where((F.col("other") + F.col("content") >= 3) | ~F.col("key").rlike("^(name|below .) "))
    return TreeModel({r["key"]: (r["other"], r["content"]) for r in common.collect()})


def extract_main_text(pages: DataFrame, model: TreeModel, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page; "" for null, empty or textless pages."""
    return add_columns(pages, [html], lambda rows: [(model.main_text(h),) for h in rows],
                       [StructField("text", StringType())], keep)
