"""From raw documents to training shards.

Toxic documents go, one document of each group of near-copies stays, documents
that hold benchmark passages go, sources are mixed to their target weights, and
what is left is dealt into shards.  Each stage's result is stored and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.llm.decontaminate import without_benchmark
from barwright.llm.mixing import repeated_by_mix
from barwright.llm.ngram_join import without_near_copies
from barwright.llm.sharding import with_shards
from barwright.llm.tables import read, written
from barwright.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", repeated_by_mix),
    ("shards", with_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
