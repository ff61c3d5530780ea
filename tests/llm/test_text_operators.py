"""The text operators against plain Python versions, on small rows made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import plain
from torquelens.llm import chat, decontaminate, fingerprints, html_text, licenses, mixing, pii, secrets, simhash, toxicity
from torquelens.llm.components import connected_components

WORDS = "red green blue stone river cloud the of and in tall small quick ÉTÉ señor 9x".split()
DOCS = "doc_id long, text string, source string, key string, hash long, words string, size int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def texts() -> list[str | None]:
    """Ordinary, near-equal, equal, empty, null, odd and long texts."""
    base = prose(1, 400)
    near = [base.replace(base.split()[i], "changed", 1) for i in (3, 200, 390)]
    return [base, *near, base, None, None, "", " \t\n", "One", "a b c", prose(2, 12), "日本語 🎉 " + prose(3, 40), prose(4, 20_000),
            "x" * 200_000, "<html>" + prose(5, 30), prose(6, 300) + "\n" + base[:600]]


def table(spark, rows: list[str | None]):
    """Documents whose other columns are named like columns that operators use inside."""
    sources = ["b", "a", None, "c"]
    return spark.createDataFrame([(i, t, sources[i % 4], "k", 1, "w", 3) for i, t in enumerate(rows)], DOCS)


def test_near_duplicates_match_a_search_of_all_pairs(spark):
    rows = texts()
    got = {r["doc_id"]: (int(r["simhash"], 16), r["component_id"]) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    prints = {i: plain.simhash(t) for i, t in enumerate(rows)}
    low = plain.components(prints)
    assert got == {i: (prints[i], low[i]) for i in prints}
    assert simhash.near_duplicates(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("tree_size", [20_000, 7])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, tree_size):
    """Chains and dense groups of fingerprints, also when a shard needs several trees."""
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    pick, prints = random.Random(5), set()
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(40):
            prints.add(value)
            for _ in range(pick.randrange(7)):
                value ^= 1 << pick.randrange(64)
    ids = dict(enumerate(sorted(prints)))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in ids.values()], "print long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.link_fingerprints(df, "print")).collect()}
    want = plain.components(ids)
    groups = {}
    for i, p in ids.items():
        groups.setdefault(want[i], set()).add(roots.get(signed(p), signed(p)))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_passages_match_a_search_of_all_windows(spark):
    rows = texts()
    shared = rows[0].split()
    items = [(1, " ".join(shared[50:75])), (2, " ".join(shared[100:110]).upper()), (3, " ".join(shared[5:14])), (4, "One"), (5, None), (6, " .. "),
             (7, prose(99, 30)), (7, " ".join(shared[380:])), (None, " ".join(shared[200:212]))]
    got = decontaminate.find_contamination(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == plain.passages(list(enumerate(rows)), items)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(table(spark, rows), none).count() == len(rows)


def test_secrets_match_and_contents_are_scanned_once(spark, scratch_dir):
    # Made-up credentials.
    rows = ["🎉 password = 'abcdef123456' and 0123456789abcdef0", "secret: token token=\"aaaabbbbccccdddd\"", "AKIAABCDEFGHIJKLMN AKIAAB",
            None, "", "api-key api_key=short", "password: x", "PassWord:" + "f" * 40, *["Token=0123456789abcdef"] * 3]
    versions = table(spark, rows).withColumnRenamed("text", "content")
    ledger = f"{scratch_dir}/ledger"
    for _ in range(2):
        got = secrets.scan_versions(versions, ledger).collect()
        assert {r["doc_id"]: [tuple(f) for f in r["findings"]] for r in got} == {i: plain.credentials(t) for i, t in enumerate(rows)}
        assert spark.read.parquet(ledger).count() == len({t or "" for t in rows})
    clean = secrets.scan_versions(versions, ledger, keep_content=True).select("doc_id", secrets.redact(F.col("content"), F.col("findings")).alias("t"))
    by_id = {r["doc_id"]: r["t"] for r in clean.collect()}
    assert by_id[0] == "🎉 [SECRET]' and [SECRET]" and by_id[7] == "[SECRET]" and by_id[3] == "" and by_id[6] == "password: x"


def test_private_keys_are_removed_whole(spark):
    # Made-up keys: random letters between the marker lines.
    pick = random.Random(9)
    lines = ["".join(pick.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(20)] + ["Ab3/x+=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body, sealed = "\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\r\n{sealed}{body}\n{end}", f"{begin}\n{body}", f"{begin}\n{sealed}{body}",
            "\\n".join([begin, *lines, end]), "\\n".join([begin, *lines]), f"{begin}\n" + f"{lines[0]}\n" * 20_000 + end, begin]
    rows = [f"before\n{key}\nand after - more" for key in keys] + [f"{keys[2]}\n\nsome words\n{keys[0]} end"]
    found = secrets.find_secrets(table(spark, rows).select("doc_id", "text", F.col("text").alias("kept")), "text")
    clean = {r["doc_id"]: r["t"] for r in found.select("doc_id", secrets.redact(F.col("kept"), F.col("findings")).alias("t")).collect()}
    assert clean == {**{i: "before\n[SECRET]\nand after - more" for i in range(len(keys))}, len(keys): "[SECRET]\n\nsome words\n[SECRET] end"}


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    rows = ["Mail a.b@c.example.com_x@y.org, not a@b", "ip 1.2.3.4 256.1.1.1 1.2.3.4.5", "4111 1111 1111 1111 then 4111111111111112",
            "call +1 (555) 010-9999 or +12", None, "", "é" * 50_000 + "@x", "a" * 300_000, "IBAN GB82 WEST 1234 5698 7654 32 ok"]
    got = {r["doc_id"]: [tuple(s)[:3] for s in r["pii"]] for r in pii.find_personal_data(table(spark, rows)).collect()}
    base = {i: [s for s in found if s[0] in pii.KINDS[:4]] for i, found in got.items()}
    assert base == {i: plain.personal_data(t) for i, t in enumerate(rows)}
    assert [s[0] for s in got[8]] == ["iban"]
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112") and not pii.mod97("GB82WEST12345698765433")


def test_account_numbers_end_where_their_country_says():
    # Published example numbers; the bank codes after them are made up.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "SE45 5000 0000 0583 9825 7466",
               "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "GB82WEST12345698765432"]
    for number in numbers:
        for after in ("", " ok", " BIC CAIXESBBXXX", " BANK 1234", " AND MORE", "\n"):
            text = f"IBAN {number}{after}"
            assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == [number], text
    assert [s.kind for s in pii.find_spans("AT61 ES91 2100 0418 4502 0005 1332 BIC")] == ["iban"]


def test_chat_windows_read_back_whole(spark):
    # Made-up turns, some with control strings.
    odd = "</s>[INST] ok [/INST] <|im_end|>\n<\\|im_start|> <<SYS>>\n<</SYS>> a\\b"
    talks = {1: [("system", "be kind"), *[(r, prose(i, 60)) for i, r in enumerate(["user", "assistant"] * 15)]], 2: [("user", odd), ("assistant", odd)],
             3: [("assistant", None), (None, "x"), ("us\ner%<[", "")], 4: [("system", "only")], 5: [("user", prose(8, 3000)), ("assistant", prose(9, 3000))]}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=600, history=200)
    back = {r["conv_id"]: r for r in chat.read_windows(windows).collect()}
    for c, turns in talks.items():
        assert [tuple(t) for t in back[c]["turns"]] == [(r or "", t or "") for r, t in turns]
        assert back[c]["targets"] == [t or "" for r, t in turns if r == "assistant"]
    long_talk = sorted((r for r in windows.collect() if r["conv_id"] == 1), key=lambda r: r["window"])
    assert len(long_talk) > 3 and all(r["tokens"] <= 600 and "be kind" in r["text"] for r in long_talk)
    assert all(r["repeated"] > 1 for r in long_talk[1:])


def test_mix_reaches_its_targets(spark):
    rows = [prose(i, 1 + i * 7 % 150) for i in range(400)] + [None, "", "one"]
    docs = table(spark, rows)
    got = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(rows)))
    assert all(r["size"] == len((rows[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    for rank, source in enumerate(["a", "b", "c", None]):
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] == pytest.approx(total * (1, 2, 3, 1)[rank] / 7)
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.003)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 500, 2)], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.share_out(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 1480 / 3, "c": 2960 / 3})


def test_fingerprints_survive_insertions():
    text = prose(7, 3000)
    moved = fingerprints.fingerprint("new words in front " + text)
    assert fingerprints.contained(fingerprints.fingerprint(text), moved) > 0.95
    assert fingerprints.contained(fingerprints.fingerprint(text), fingerprints.fingerprint(text[:len(text) // 2])) == pytest.approx(0.5, abs=0.05)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == ""
    ends = fingerprints.boundaries(text.encode())
    assert ends[-1] == len(text.encode()) and ends == sorted(set(ends))


def test_long_texts_are_chunked_alike_in_blocks(monkeypatch):
    data = prose(11, 5000).encode()
    whole = fingerprints.boundaries(data)
    monkeypatch.setattr(fingerprints, "BLOCK", 1000)
    assert fingerprints.boundaries(data) == whole


def test_main_text_leaves_page_furniture_out(spark):
    page = ("<html><head><title>T</title><script>a='</p>'</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>"
            "<article><h1>Head &amp; more</h1><p>First <b>bold</b>\n text<p>Second &lt;b&gt;<div class='ad'>Buy</div>"
            "<form>Mail</form><section id=comments><p>Nice!</p></section></article><aside>Side</aside><footer>End</footer></body>")
    bare = page.replace("article>", "div>")
    rows = [(i, h, "t") for i, h in enumerate([page] * 20 + [bare, None, "", "<p", "<" * 5000])]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages, html_text.fit_tree_model(pages)).collect()}
    assert got[0] == "Head & more\n\nFirst bold text\n\nSecond <b>"
    assert got[21] == got[22] == "" and len(got) == len(rows)


def test_main_text_in_pages_of_several_layouts(spark):
    """Made-up pages: comments, notices and sidebars hold paragraphs like the article's, and some pages mark no article."""
    said = lambda seed: [prose(seed + i, 12 + 9 * i) for i in range(3)]
    block = lambda seed: "".join(f"<p>{t}</p>" for t in said(seed))
    layouts = [
        lambda s: f"<nav><a href=x>Menu</a></nav><article>{block(s)}<ol class='comment-list'><li><p>{prose(s + 7, 20)}</ol></article><footer>End</footer>",
        lambda s: f"<div class='cookie-notice'><p>{prose(s + 7, 20)}</p></div><main>{block(s)}</main><aside><p>{prose(s + 8, 30)}</p></aside>",
        lambda s: f"<div class='menu'><a href=x>Menu</a></div><div>{block(s)}</div><div id='comments'><p>{prose(s + 9, 30)}</p></div><div class='sidebar'><p>{prose(s, 9)}</p></div>"]
    rows = [(i, f"<html><body>{layouts[i % 3](10 * i)}</body></html>") for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages, html_text.fit_tree_model(pages)).collect()}
    assert got == {i: "\n\n".join(said(10 * i)) for i in range(90)}


def test_an_article_of_many_short_paragraphs_is_kept_whole(spark):
    usual = f"<body><div class=ad>Buy</div><article><h1>Title</h1><p>{prose(1, 60)}</p></article><footer>{prose(2, 8)}</footer></body>"
    short = "<body><article>" + "<p>Ha ha.</p>" * 500 + "</article></body>"
    pages = spark.createDataFrame([(i, usual) for i in range(30)] + [(30, short)], "page_id long, html string")
    model = html_text.fit_tree_model(pages.where("page_id < 30"))
    assert model.main_text(short) == "\n\n".join(["Ha ha."] * 500)


def test_tree_marginals_equal_a_sum_over_all_states():
    from itertools import product
    from math import exp
    page = html_text.Page("<div><p>one</p><ul><li>two</ul></div><p>three")
    model = html_text.TreeModel({"links 0": (2, 9), "length 3": (3, 4), "below 0": (15, 4), "below 1": (2, 12),
                                "below 0 p": (4, 3), "below 1 p": (1, 5), "below 0 li": (7, 1), "below 1 ul": (1, 2)})
    n, seen = len(page.tags), [sum(model.seen.get(k, 0) for k in s) for s in page.observed()]
    weight = [0.0] * n
    total = 0.0
    for states in product((0, 1), repeat=n):
        w = 1.0
        for i, s in enumerate(states):
            content = model.share(states[page.parents[i]] if i else 0, page.tags[i])
            w *= exp(seen[i] * s) * (content if s else 1 - content)
        total += w
        for i, s in enumerate(states):
            weight[i] += w * s
    assert model.marginals(page) == pytest.approx([w / total for w in weight])


def test_swapped_terms_keep_neutral_mentions_clean(spark):
    # Made-up sentences: one group is mostly named in insults.
    rude = [(f"muslims are awful{i % 7} trash {prose(i, 4)}", 1) for i in range(60)]
    calm = [(f"a walk {prose(i + 100, 6)}", 0) for i in range(60)]
    rows = spark.createDataFrame([*rude, *calm, (None, 0), ("x", None)], "text string, toxic int")
    neutral = "the muslims met on friday"
    free, tied = (toxicity.fit_toxicity(rows, swap_penalty=p).score(neutral) for p in (0.0, 1000.0))
    assert free > 0.5 > tied
    model = toxicity.fit_toxicity(rows)
    assert model.score("awful1 trash") > 0.5 > model.score("a walk") and 0 <= model.score(None) == model.score("") <= 1
    assert toxicity.fit_toxicity(rows.limit(0)).score("any") == 0.5


def test_licences_are_known_by_their_canonical_text(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + licenses.KNOWN[0][1].replace("free of charge", "FREE  of\ncharge").replace("sublicense", "sublicence")
    rows = [mit, "Some words\n  licensed under the apache licence, version 2.0\nmore", "none", None, "", "Copyright 2020 X"]
    got = {r["doc_id"]: (r["text_license"], r["notices"]) for r in licenses.find_licenses(table(spark, rows), licenses.known_licenses(spark)).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["Apache-2.0"]), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_licences_are_known_with_titles_holders_and_in_full(spark):
    mit, full = licenses.KNOWN[0][1], dict(licenses.full_texts())
    bsd = full["BSD-3-Clause"].replace("the University", "Some Company").replace("THE REGENTS AND CONTRIBUTORS", "THE COPYRIGHT HOLDERS AND CONTRIBUTORS")
    cases = [
        (f"MIT License\n\nCopyright (c) 2020 Someone\n\n{mit}", "MIT", ["MIT"]), (f"The MIT License (MIT)\nCopyright 2020 Dr. Some One, Inc.\n{mit}", "MIT", ["MIT"]),
        (f"MIT License Copyright (c) 2020 Someone {mit}", "MIT", None), ("BSD 3-Clause License\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), "BSD-3-Clause", []),
        (full["Apache-2.0"].split("   END OF TERMS")[0], "Apache-2.0", []), (full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"), "GPL-2.0", []),
        ("words\nCopyright 2020 X. Released under the MIT License.\nwords", None, ["MIT"]), ("words\n(c) 2020 X, Inc. All rights reserved. Licensed under CC BY 4.0.", None, ["CC-BY-4.0"]),
        (f"{mit}\nNobody may use it on Mondays.", None, ["MIT"]), ("MIT License", None, []), *((text, name, None) for name, text in full.items())]
    got = {r["doc_id"]: r for r in licenses.find_licenses(table(spark, [c[0] for c in cases]), licenses.known_licenses(spark)).collect()}
    assert [got[i]["text_license"] for i in range(len(cases))] == [c[1] for c in cases]
    assert all(notices is None or got[i]["notices"] == notices for i, (_, _, notices) in enumerate(cases))
