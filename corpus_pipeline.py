"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder of the input tables. Its result is written as Parquet and
read again for the next one, so a lost executor never costs more than a stage.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellpulse.llm.mixing import mix, repeated
from cellpulse.llm.near_duplicates import near_duplicate_classes
from cellpulse.llm.packing import pack_documents
from cellpulse.llm.quality_rules import judge
from cellpulse.llm.substring_removal import remove_repeated
from cellpulse.llm.tables import documents
from cellpulse.sinks.workspace import materialize


#: A repeated passage is at least this long: less than 50 words, more than common phrases.
PASSAGE_BYTES = 240


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return judge(docs).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row per id."""
    kept = near_duplicate_classes(docs).where("kept").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").withColumn("_copy", copy).where("_copy = 1").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of ``PASSAGE_BYTES`` that occur more than once out of the texts.

    Characters that a cut splits go too. Documents of which nothing is left are
    dropped; untouched ones stay as they are."""
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(left)
    cut = remove_repeated(docs, PASSAGE_BYTES).where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast("bigint"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target weights."""
    return repeated(mix(docs, [5, 2, 1])).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, end_id=1)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
