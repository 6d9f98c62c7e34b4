"""From raw documents to training tokens: languages, near copies, benchmark passages, token ids.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the columns they came with; the last
one returns their tokens. `folder` holds the tables, of which `benchmark` is used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molspark.functions.store import stored
from molspark.llm import byte_bpe, language
from molspark.llm.decontaminate import find_leaks
from molspark.llm.near_duplicates import near_duplicates
from molspark.llm.queries import tokenizer_file
from molspark.sources.tables import table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones are in; null texts and texts without letters go."""
    found = language.predicted(docs, language.train(docs), F.col("text"))
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), found.alias("found"))
    return marked.where(F.col("found.lang") != language.UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, alike by four fifths: that of the smallest id, once if its row is repeated."""
    kept = near_duplicates(docs, percent=80).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed, in place of its text."""
    encoded = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")
    return encoded.withColumn("n_tokens", byte_bpe.n_tokens(F.col("token_ids")))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the documents; what each keeps is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
