"""Turn a folder of raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one reads it:

1. documents without a recognisable language go;
2. one document of each group of near duplicates stays;
3. passages that occur more than once are cut out of the texts;
4. documents that hold passages of the benchmark go;
5. the rest is packed into sequences of token ids.

All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.decontamination import without_benchmark
from keytally.llm.files import new_folder
from keytally.llm.language import with_language
from keytally.llm.packing import pack
from keytally.llm.simhash import without_near_duplicates
from keytally.llm.substrings import without_repeats
from keytally.llm.texts import table
from keytally.llm.tokens import WORD_VOCABULARY, tokenizer_json


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the labeller can tell."""
    return with_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; those with nothing else go."""
    kept = without_repeats(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 4096 tokens, a row per piece of a document."""
    return pack(docs, tokenizer_json(WORD_VOCABULARY))


STAGES = [
    ("language", recognised_language),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", unrepeated_passages),
    ("benchmark", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs, target = table(spark, folder, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
