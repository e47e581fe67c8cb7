"""Secret scans with an incremental ledger of contents.

Every version of every file is addressed by the hash of its content. The ledger
records which content was scanned with which version of each rule, so a run
scans only pairs it has not seen: a new content once, however many paths hold
it, and old contents only when a rule changed. Findings are joined back to all
paths.

Only columns are used: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import store

LEDGER = "content string, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern and, where not every match counts, which part must be how long.

    Raise ``version`` with every change, so that known contents are scanned again.
    """

    name: str
    pattern: str
    part: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Runs are matched whole, so a least length in the pattern finds the same runs as one checked later.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def content_address(text: Column) -> Column:
    """SHA-256 of the content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _long_enough(rule: Rule) -> Callable[[Column], Column]:
    return lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.part)) >= rule.least


def _scan(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``content`` and ``text`` with an array ``due`` of rule names.

    A text is split at the matches of a rule. The lengths of the parts and of
    the matches, added up in order, give each match's place.
    """
    matches = {
        f"_{r.name}": F.when(F.array_contains("due", r.name), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))) for r in rules
    }
    found = []
    for rule in rules:
        own = F.col(f"_{rule.name}")
        gaps = F.when(F.size(own) > 0, F.split("text", rule.pattern, -1))
        parts = F.arrays_zip(
            F.transform(gaps, F.length).alias("gap"),
            F.transform(own, F.length).alias("size"),
            F.transform(own, _long_enough(rule)).alias("kept"),
        )
        found.append(F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"), own.isNotNull().alias("due"), parts.alias("parts")))
    rows = contents.withColumns(matches).select("content", F.explode(F.array(*found)).alias("of")).where("of.due").select("content", "of.*").drop("due")
    key = ["content", "rule", "version"]
    # A version that is listed twice was scanned twice.
    rows = store(rows, "secret-matches").dropDuplicates(key)
    inside = Window.partitionBy(*key).orderBy("place")
    end = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(inside).cast("int")
    spans = (
        rows.where("parts is not null")
        .select(*key, F.posexplode("parts").alias("place", "part"))
        .withColumn("end", end)
        .where("part.kept")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("part.size")).alias("start"), "end"))).alias("spans"))
    )
    return rows.drop("parts").join(spans, key, "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")))


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for all contents of ``versions`` that ``ledger`` lacks for some rule.

    ``versions`` holds ``path`` and ``text``, one row for each historical
    version of each file; a null text is an empty one, and null is a path like
    any other. Append the result to the ledger. Equal contents give one row for
    each rule, however often they are listed.
    """
    spark = versions.sparkSession
    known = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    done = ledger.join(F.broadcast(known), ["rule", "version"]).groupBy("content").agg(F.collect_set("rule").alias("done"))
    addressed = versions.select("path", content_address(F.col("text")).alias("content"))
    one_path = addressed.groupBy("content").agg(F.min("path").alias("one_path"))
    names = F.array(*(F.lit(r.name) for r in rules))
    due = (
        one_path.join(done, "content", "left")
        .select("content", "one_path", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("due"))
        .where(F.size("due") > 0)
    )
    text = F.coalesce("text", F.lit(""))
    texts = versions.select("path", text.alias("text"), content_address(text).alias("content"))
    # The path is part of the key, so that copies of one content don't meet in one task.
    contents = texts.join(due, (texts["content"] == due["content"]) & texts["path"].eqNullSafe(due["one_path"]))
    return _scan(contents.select(texts["content"], "text", "due"), rules)


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path``, ``content`` and ``found`` for each row of ``versions``.

    ``found`` holds the rule's position in ``rules``, its name, and start and
    end of each finding (characters, end exclusive), in order of the text.
    """
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)))
    versions_of = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.version)))
    spans = (
        ledger.where(F.element_at(versions_of, F.col("rule")) == F.col("version"))
        .dropDuplicates(["content", "rule"])
        .select("content", "rule", F.explode("spans").alias("span"))
        .groupBy("content")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", F.element_at(order, F.col("rule")).alias("order"), "rule", "span.end"))).alias("found"))
    )
    empty = F.array().cast(spans.schema["found"].dataType)
    addressed = versions.select("path", content_address(F.col("text")).alias("content"))
    return addressed.join(spans, "content", "left").select("path", "content", F.coalesce("found", empty).alias("found"))
