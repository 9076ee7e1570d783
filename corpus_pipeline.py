"""From raw documents to packed training sequences, in stored stages.

Each stage is a function of (spark, docs, folder) and works on all that the
stage before it kept. Its result is written to the shared folder and read back,
so a stopped run or a lost executor never repeats an earlier stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import read_documents, stored
from shelfwise.llm.exact_dedup import exact_dedup_stage
from shelfwise.llm.jaccard_join import near_duplicates_stage
from shelfwise.llm.language import language_stage
from shelfwise.llm.mixing import mix_stage
from shelfwise.llm.packing import pack_stage

STAGES = [
    ("recognised languages", language_stage),
    ("exact duplicates", exact_dedup_stage),
    ("near duplicates", near_duplicates_stage),
    ("source mix", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences' pieces from the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
