"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the
stage before it kept, and has its output written before the next one starts,
so a lost executor costs at most one stage. All stages but the last return the
columns of ``documents``.

A null or empty text passes the first two stages. Rows without a doc_id are
never duplicates; rows that share one share its decision. An empty table passes
through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbline.llm import mixing, near_duplicates, packing, toxicity
from arbline.llm.subwords import vocabulary
from arbline.llm.tables import written
from arbline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, 80 per cent alike."""
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as the tempered mix of their sources asks; none is lost."""
    return mixing.mix_sources(docs)[0].select(*[f"`{c}`" for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: one row for each piece of a document."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
