"""From raw documents to token ids: language, near copies, repeated passages, target mix, encoding.

Every stage takes (spark, docs, folder of the input tables) and works on all
documents that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marginlab.llm.bpe import as_token_ids
from marginlab.llm.langid import in_known_language
from marginlab.llm.mixing import in_target_mix
from marginlab.llm.passages import without_repeated_passages
from marginlab.llm.simhash import without_near_duplicates
from marginlab.sources.sinks import stage

STAGES = [
    ("language", in_known_language),
    ("near copies", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("target mix", in_target_mix),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    for _, apply in STAGES:
        docs = stage(spark, apply(spark, docs, source), "corpus")
    return docs
