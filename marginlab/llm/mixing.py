"""Mixing to target weights: documents belong to several domains at once, to the degree a classifier says.

A classifier fitted on a table of labelled documents gives every document a
probability for each domain.  Projected gradient steps then find rates, zero or
more, at which the documents' expected tokens add up to each domain's target.
"""

from __future__ import annotations

import math
import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.sources.sinks import stage

#: Labelled documents and marker words the classifier uses, and gradient steps at most.
SAMPLE_DOCS, MARKERS, STEPS = 20_000, 256, 60
#: Pull of every rate towards 1 against the distance from the targets.
PULL = 0.002
#: Share of tokens wanted from each domain of the documents table.
TARGETS = {"clean": 0.94, "junk": 0.03, "toxic": 0.03}


class DomainModel(NamedTuple):
    """Log odds of each domain: without any marker word, and the change each marker word brings."""

    domains: list[str]
    base: list[float]
    markers: dict[str, list[float]]


def _features(text: Column) -> Column:
    """The distinct words of a text and its distinct runs of two or more signs."""
    words = F.split(text, r"[\s\p{Punct}]+")
    return F.array_distinct(F.concat(words, F.regexp_extract_all(text, F.lit(r"([^\p{L}\p{N}\s]{2,}| \| )"), F.lit(1))))


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DomainModel:
    """Naive Bayes over the words that tell domains apart best.

    ``labelled`` has (id, domain).  At most SAMPLE_DOCS of its rows are used,
    taken by a hash of the id; rows with a null count for nothing.
    """
    known = labelled.toDF("id", "domain").dropna().dropDuplicates(["id"])
    known = F.broadcast(known.orderBy(F.xxhash64("id")).limit(SAMPLE_DOCS))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).join(
        known, "id").select("domain", _features(F.col("text")).alias("words"))
    sizes = {row.domain: row["count"] for row in rows.groupBy("domain").count().collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        return DomainModel([], [], {})
    counts = [F.count_if(F.col("domain") == name).alias(f"n{k}") for k, name in enumerate(domains)]
    words = rows.select("domain", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *counts)
    gain = sum((F.when(F.col(f"n{k}") > 0, F.col(f"n{k}") * F.log(F.col(f"n{k}") * total / (F.col("n") * sizes[name]))).otherwise(0.0)
                for k, name in enumerate(domains)), F.lit(0.0))
    # Words typical of one domain; others say more about language and length than about the domain.
    typical = F.lit(len(domains) < 2)
    for k, name in enumerate(domains):
        rest = total - sizes[name]
        if sizes[name] <= rest:
            typical |= F.col(f"n{k}") / sizes[name] >= 3 * (F.col("n") - F.col(f"n{k}")) / rest
    top = words.where((F.col("word") != "") & (F.col("n") >= 5) & typical).orderBy(gain.desc(), "word").limit(MARKERS).collect()
    base, markers = [math.log(sizes[name] / total) for name in domains], {row.word: [] for row in top}
    for k, name in enumerate(domains):
        for row in top:
            share = (row[f"n{k}"] + 0.1) / (sizes[name] + 0.2)
            markers[row.word].append(math.log(share / (1 - share)))
            base[k] += math.log(1 - share)
    return DomainModel(domains, base, markers)


def posteriors(text: Column, model: DomainModel) -> Column:
    """Array of each domain's probability, to three decimals; sums to about 1."""
    if not model.markers:
        return F.array(*(F.lit(round(math.exp(x), 3)) for x in model.base))
    found = F.array_intersect(_features(F.coalesce(text, F.lit(""))), F.array(*map(F.lit, model.markers)))
    changes = F.create_map(*(x for word, change in model.markers.items() for x in (F.lit(word), F.array(*map(F.lit, change)))))
    odds = F.aggregate(found, F.array(*map(F.lit, model.base)),
                       lambda total, word: F.zip_with(total, F.element_at(changes, word), lambda a, b: a + b))
    weights = F.transform(F.array(odds), lambda x: F.transform(x, lambda one: F.exp(one - F.array_max(x))))
    return F.transform(weights, lambda x: F.transform(
        x, lambda one: F.round(one / F.aggregate(x, F.lit(0.0), lambda a, b: a + b), 3)))[0]


def _rate(chances: Column, steps: list[list[float]]) -> Column:
    """A document's rate after all gradient steps, each given as its slope per unit of each domain."""
    slopes = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    return F.aggregate(slopes, F.lit(1.0), lambda rate, slope: F.greatest(F.lit(0.0), rate - PULL * (rate - 1) - F.aggregate(
        F.zip_with(slope, chances, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(spark: SparkSession, chances: DataFrame, domains: list[str], targets: dict[str, float]) -> list[list[float]]:
    """Gradient steps for ``chances`` (chances, tokens), one row per document.

    Documents with equal probabilities get equal rates, so they are summed up
    first.  The domain with the largest target sets the total, so that its
    documents stay; a domain with less than its share falls short of it.
    """
    cells = stage(spark, chances.groupBy("chances").agg(F.sum("tokens").alias("tokens")), "cells")

    def totals(weight: Column) -> list[float]:
        row = cells.agg(*(F.sum(F.col("chances")[k] * F.col("tokens") * weight) for k in range(len(domains)))).first()
        return [x or 0.0 for x in row]

    there = totals(F.lit(1.0))
    weights = [targets.get(name, 0.0) for name in domains]
    _, share = max(((want, have / want) for have, want in zip(there, weights) if want > 0 and have > 0), default=(0.0, 0.0))
    aims = [min(have, want * share) for have, want in zip(there, weights)]
    steps: list[list[float]] = []
    for _ in range(STEPS if share else 0):
        now = totals(_rate(F.col("chances"), steps)) if steps else there
        off = [(x - aim) / have if have else 0.0 for x, aim, have in zip(now, aims, there)]
        if steps and max(map(abs, off)) < 0.002:
            break
        steps.append(off)
    return steps


def mixed(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float], carry: list[str],
          id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """The ``carry`` columns of all rows with tokens, chances (one for each returned domain), rate and copies.

    ``copies`` is the rate rounded up or down, by a hash of id and text, so that
    it is right on average.  Null and empty texts have no tokens.  Without
    labelled documents or targets that occur, every rate is 1.
    """
    model = fit_domains(docs, labelled, id_col, text_col)
    text = F.col(text_col).cast("string")
    rows = docs.select(F.struct(*carry).alias("row"), F.xxhash64(id_col, text_col).alias("pick"), posteriors(text, model).alias("chances"),
                       F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"))
    if text_col not in carry:
        rows = stage(spark, rows, "chances")
    steps = fit_rates(spark, rows.select("chances", "tokens"), model.domains, targets) if model.domains else []
    rate = F.round(_rate(F.col("chances"), steps), 2) if steps else F.lit(1.0)
    luck = F.pmod("pick", F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("rate", rate)
    return rows.select("row.*", "tokens", "chances", "rate", F.floor(F.col("rate") + luck).cast("int").alias("copies")), model.domains


def _labelled(spark: SparkSession, source: str) -> DataFrame:
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "junk")
    return spark.read.parquet(os.path.join(source, "labels.parquet")).select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which it enters the mix."""
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    rows, domains = mixed(spark, docs, _labelled(spark, source), TARGETS, ["doc_id", "source"])
    return rows.select("doc_id", "source", "tokens", *(F.col("chances")[k].alias(f"p_{name}") for k, name in enumerate(domains)),
                       "rate", "copies")


def in_target_mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents, each as often as its rate says."""
    rows, _ = mixed(spark, docs.select(F.struct(*docs.columns).alias("all"), "doc_id", "text"), _labelled(spark, source),
                    TARGETS, ["all", "text"])
    return rows.where("copies > 0").select("all", F.explode(F.sequence(F.lit(1), "copies"))).select("all.*")
