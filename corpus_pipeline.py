"""From raw documents to packed training sequences, one written stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.factorisation import train_quality
from strata.llm.labelled import score_texts
from strata.llm.mixing import mixed_texts
from strata.llm.ngram_join import keep_one_per_group
from strata.llm.packing import pack_texts
from strata.llm.toxicity import flag_toxic
from strata.session import new_output_dir
from strata.sources.tables import read_table

LEAST_QUALITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass at the threshold of their language.

    NULL and empty texts are scored as empty, and rows that repeat a document share its fate.
    """
    flagged = flag_toxic(docs, read_table(spark, sf_dir, "labels"), score_col="_toxicity", flag_col="_toxic")
    return flagged.where(~F.col("_toxic")).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least ``LEAST_QUALITY``; NULL texts are scored as empty."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return score_texts(docs, model, out_col="_quality").where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. NULL texts and texts without words duplicate nothing."""
    return keep_one_per_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of documents as the mix takes them, whole documents where it takes all blocks of a pass.

    Texts without words, and NULL, have nothing to take and drop out.
    """
    return mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the training sequence (bin) that each, or each piece of a long one, goes to.

    No sequence has two passages of one document.
    """
    return pack_texts(docs, cluster_col="doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read back by the next."""
    docs = read_table(spark, sf_dir, "documents")
    out = new_output_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
