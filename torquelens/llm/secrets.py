"""Find credentials in every version of every file, scanning each content once.

Versions are addressed by the SHA-256 of their content.  A ledger, a Parquet
folder, remembers what each rule set found in each content.  A scan reads only
contents the ledger lacks for the current rules, adds them, and joins the
findings back to all paths and versions that hold the content.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: The group of the pattern that must have at least ``least`` characters.
    group: int = 0
    least: int = 0


#: A private key from its BEGIN to its END line.  Without an END line before the next key or certificate, it takes the
#: header and base64 lines that follow.  Line breaks may be written as \n, as in JSON.  All repetition is possessive, so
#: long keys need no backtracking.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:(?:(?:\s|\\+[nr])++[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)++(?=(?:\s|\\+[nr])++[A-Za-z0-9+/=]{20}))?+"
    r"(?:(?:\s|\\+[nr])++[A-Za-z0-9+/=]{20,}+|(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))*+)")

#: In the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    return sha256(repr(rules).encode()).hexdigest()[:16]


def _positions(between: Column, matches: Column, groups: Column, rule: Rule, rank: int) -> Column:
    """Matches as (start, rank, end, kind): each starts after all text before it."""
    span = "array<struct<start:int,rank:int,end:int,kind:string>>"
    step = lambda done, i: F.struct(
        (done["at"] + F.length(F.get(between, i)) + F.length(F.get(matches, i))).alias("at"),
        F.when(F.length(F.get(groups, i)) >= rule.least, F.concat(done["found"], F.array(F.struct(
            (done["at"] + F.length(F.get(between, i))).alias("start"), F.lit(rank).alias("rank"),
            (done["at"] + F.length(F.get(between, i)) + F.length(F.get(matches, i))).alias("end"), F.lit(rule.kind).alias("kind"))).cast(span)))
        .otherwise(done["found"]).alias("found"))
    none = F.array().cast(span)
    return F.when(F.size(matches) == 0, none).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.size(matches) - 1), F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"]))


def find_secrets(contents: DataFrame, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``contents`` without ``text``, with ``findings``: kind, start and end (code points) by start, then rule."""
    others = [c for c in contents.columns if c != text]
    content = F.col(text)
    matched = contents.select(*others, content, *(F.regexp_extract_all(content, F.lit(r.pattern), F.lit(0)).alias(f"_m{i}") for i, r in enumerate(rules)))
    # Only texts with a match are taken apart to learn where it is.
    parts = matched.select(*others, *(F.col(f"_m{i}") for i in range(len(rules))), *(
        F.when(F.size(f"_m{i}") > 0, F.split(content, r.pattern, -1)).alias(f"_b{i}") for i, r in enumerate(rules)), *(
        (F.when(F.size(f"_m{i}") > 0, F.regexp_extract_all(content, F.lit(r.pattern), F.lit(r.group))) if r.group else F.col(f"_m{i}")).alias(f"_g{i}")
        for i, r in enumerate(rules)))
    found = F.array_sort(F.concat(*(_positions(F.col(f"_b{i}"), F.col(f"_m{i}"), F.col(f"_g{i}"), r, i) for i, r in enumerate(rules))))
    return parts.select(*others, F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("findings"))


FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def _read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"blob string, rules string, findings {FINDINGS}").parquet(ledger).where(F.col("rules") == version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_versions(versions: DataFrame, ledger: str, content: str = "content", rules: tuple[Rule, ...] = RULES,
                  keep_content: bool = False) -> DataFrame:
    """``versions`` with ``blob`` (the SHA-256 of their content) and ``findings``, and without content unless it is kept.

    Every row is a version of a file and may have any columns beside
    ``content``, of which ``blob`` and ``findings`` give way to the new ones; null content is empty.  New contents are added to the folder
    ``ledger``, which one scan at a time may write.
    """
    version = rules_version(rules)
    addressed = versions.withColumn(content, F.coalesce(content, F.lit(""))).withColumn("blob", F.sha2(content, 256))
    known = _read_ledger(versions.sparkSession, ledger, version)
    unseen = addressed if known is None else addressed.join(known.select("blob"), "blob", "left_anti")
    once = unseen.select("blob", content).dropDuplicates(["blob"])
    (find_secrets(once, content, rules).select("blob", F.lit(version).alias("rules"), "findings")
     .write.mode("append").parquet(ledger))
    # Most contents have no findings, so only the others are joined.
    findings = _read_ledger(versions.sparkSession, ledger, version).where(F.size("findings") > 0).select("blob", "findings")
    kept = addressed.drop("findings") if keep_content else addressed.drop(content, "findings")
    return kept.join(findings, "blob", "left").withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each run of overlapping findings replaced by ``mark``."""
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(done["out"], F.when(s["start"] < done["at"], F.lit("")).otherwise(
            F.concat(F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))).alias("out")))
    return F.aggregate(findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
