"""Secrets in documents: regular-expression rules, each run only on texts that hold its trigrams.

A text can match a rule only if it holds certain trigrams.  What these are is
read off the rule's regular expression: a list of alternatives, of which one
must be there with all its trigrams.  Postings of these trigrams are intersected
to find each rule's candidates, and the rule runs on these texts alone.  Rules
without such trigrams run on every text.
"""

from __future__ import annotations

import os
from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.sources.sinks import stage


class Rule(NamedTuple):
    """A kind of secret: matches count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Secrets with a form of their own.
KNOWN_FORMS = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"https?://[^\s:/@]+:[^\s/@]+@"),
)
_ANY = "\0"  # stands for any characters between literal ones
_MOST_FORMS = 64


def _forms(tree) -> set[str]:
    """All forms a match can take, with ``_ANY`` where the expression leaves characters open."""
    forms = {""}
    for kind, value in tree:
        name, more = str(kind), {_ANY}
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "IN" and len(value) <= 4 and all(str(x) == "LITERAL" for x, _ in value):
            more = {chr(x).lower() for _, x in value}
        elif name == "SUBPATTERN":
            more = _forms(value[-1])
        elif name == "BRANCH":
            more = set().union(*map(_forms, value[1]))
        elif name == "AT":
            more = {""}
        elif name.endswith("REPEAT"):
            low, high, part = value
            if high == 1:
                more = _forms(part) | {""}
            elif low:
                more = {form * low + (_ANY if high != low else "") for form in own} if len(own := _forms(part)) == 1 else {x + _ANY for x in own}
        forms = {a + b for a, b in product(forms, more if len(forms) * len(more) <= _MOST_FORMS else {_ANY})}
    return forms


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: a text that matches holds all trigrams of one; no alternatives if nothing is sure."""
    found = {frozenset(run[i:i + 3] for run in form.split(_ANY) for i in range(len(run) - 2)) for form in _forms(regex_parser.parse(pattern))}
    least = [x for x in found if not any(y < x for y in found)]
    return [] if frozenset() in found else sorted(sorted(x) for x in least)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, key) for every text of (key, text) that holds one of these trigrams, in either case."""
    low = docs.select("key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(x)), F.lit(x)) for x in trigrams)))
    return low.select("key", F.explode(held).alias("trigram"))


def candidates(spark: SparkSession, docs: DataFrame, rules) -> DataFrame:
    """(key, kinds) of all texts that hold the trigrams of a rule, with the kinds of all such rules."""
    wanted = [(trigram, rule.kind, number, 1 << bit, (1 << min(63, len(all_of))) - 1) for rule in rules
              for number, all_of in enumerate(trigram_query(rule.pattern)) for bit, trigram in enumerate(all_of[:63])]
    schema = "trigram string, kind string, alternative int, bit long, complete long"
    if not wanted:
        return docs.select("key", F.array().cast("array<string>").alias("kinds")).limit(0)
    queries = F.broadcast(spark.createDataFrame(wanted, schema))  # a few trigrams a rule
    found = postings(docs, sorted({x[0] for x in wanted})).join(queries, "trigram")
    met = found.groupBy("key", "kind", "alternative", "complete").agg(F.bit_or("bit").alias("held")).where("held = complete")
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _running_totals(values: Column, block: int = 256) -> Column:
    """Sums of an array's values up to each one; sums of whole blocks keep long arrays quick."""
    def total(array: Column, first: Column, count: Column) -> Column:
        return F.aggregate(F.slice(array, first, count), F.lit(0), lambda a, b: a + b)

    def whole(i: Column) -> Column:
        return F.floor(i / block).cast("int")

    blocks = F.transform(F.sequence(F.lit(0), whole(F.size(values))), lambda b: total(values, b * block + 1, F.lit(block)))
    return F.transform(values, lambda _, i: total(blocks, F.lit(1), whole(i)) + total(values, whole(i) * block + 1, i % block + 1))


def _with_spans(docs: DataFrame, rules) -> DataFrame:
    """Add ``found``: (start, number of the rule, end) of all matches, in code points, in order."""
    none = F.array().cast("array<string>")
    may = {rule.kind: F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True) for rule in rules}
    docs = docs.withColumns({f"all_{r.kind}": F.when(may[r.kind] & F.rlike("text", F.lit(r.pattern)), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)))
                             .otherwise(none) for r in rules})
    # Texts between matches and the matches' own lengths tell where each match ends.
    docs = docs.withColumns({f"ends_{r.kind}": F.when(F.size(f"all_{r.kind}") > 0, F.zip_with(
        F.slice(F.split("text", r.pattern, -1), F.lit(1), F.size(f"all_{r.kind}")), f"all_{r.kind}", lambda gap, own: F.length(gap) + F.length(own)))
        for r in rules})
    spans = []
    for number, r in enumerate(rules):
        own = F.col(f"all_{r.kind}")
        sized = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)) if r.group else own
        ends = F.zip_with(_running_totals(F.col(f"ends_{r.kind}")), F.arrays_zip(own.alias("own"), sized.alias("sized")), lambda end, x: F.struct(
            (end - F.length(x["own"])).alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.length(x["sized"]).alias("size")))
        kept = F.transform(F.filter(ends, lambda x: x["size"] >= r.least), lambda x: F.struct(x["start"], x["rule"], x["end"]))
        spans.append(F.when(F.size(own) > 0, kept).otherwise(F.array().cast("array<struct<start:int,rule:int,end:int>>")))
    return docs.withColumn("found", F.sort_array(F.concat(*spans)))


def find_secrets(spark: SparkSession, docs: DataFrame, rules=BASE_RULES + KNOWN_FORMS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, found) with one row per input row: ``found`` lists (start, rule, end) of every match, ``rule`` being its place in ``rules``.

    Matches of a rule are leftmost and do not overlap; positions count code
    points, the end is exclusive.  Null texts are empty.  Rows with the same id
    share their candidates, which changes no result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # The stored table has a known size: Spark broadcasts it if it is small.
    able = stage(spark, candidates(spark, rows.select("key", "text"), rules), "secret-candidates")
    joined = rows.join(able, "key", "left").withColumn("kinds", F.coalesce("kinds", F.array().cast("array<string>")))
    return _with_spans(joined, rules).select(F.col("id").alias(id_col), "found")


def _of_rule(spans: Column, number: int) -> Column:
    # The function has one parameter: Spark would pass an element's position as a second one.
    return F.filter(spans, lambda x: x["rule"] == number)


def _as_text(spans: Column, rules) -> Column:
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rule"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Number of secrets of each general kind in every document, a digest of their places, and the places of all secrets."""
    rules = BASE_RULES + KNOWN_FORMS
    found = find_secrets(spark, spark.read.parquet(os.path.join(source, "documents.parquet")), rules)
    counts = [F.size(_of_rule(F.col("found"), n)).cast("long").alias(f"n_{r.kind}") for n, r in enumerate(BASE_RULES)]
    base = _as_text(F.filter("found", lambda x: x["rule"] < len(BASE_RULES)), rules)
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), _as_text(F.col("found"), rules).alias("spans"))
