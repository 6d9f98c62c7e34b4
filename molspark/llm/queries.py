"""The corpus queries over a folder of tables: each applies one operator to a whole table and returns its result.

Tokenizer files are read from the folder `tokenizers`, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molspark.functions.store import shared_folder
from molspark.llm import byte_bpe, language, token_count
from molspark.llm.decontaminate import find_leaks
from molspark.llm.license_scan import find_licenses
from molspark.llm.near_duplicates import near_duplicates
from molspark.llm.page_text import main_text
from molspark.llm.token_alignment import align_tokens
from molspark.llm.token_files import read_tokens, write_tokens
from molspark.llm.url_rules import judge_urls
from molspark.llm.vector_search import nearest_vectors
from molspark.sources.tables import table


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids in the same pass, and gives a digest of both, by which two runs can be compared."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    documents = table(spark, folder, "documents").select("doc_id", "text")
    encode = byte_bpe.encoder(documents, ranks, decode=True)
    return documents.select("doc_id", encode(F.col("text")).alias("made")).select(
        "doc_id",
        byte_bpe.n_tokens(F.col("made.ids")).alias("n_tokens"),
        F.sha2("made.ids", 256).alias("ids_sha256"),
        F.sha2("made.decoded", 256).alias("decoded_sha256"),
    )


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of `limit` holds."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_count.count_tokens(documents, tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document of each group to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them, on which it can be judged."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language.predicted(documents, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and how much of it is there."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, among all."""
    return nearest_vectors(table(spark, folder, "embeddings"), is_query="vec_id % 20 = 0", k=20)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page's URL, by a short list of rules and by what can be mined from its verdicts."""
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    return judge_urls(table(spark, folder, "pages"), rules)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, and where it stands."""
    return find_licenses(table(spark, folder, "documents"))


def tokens_from_files(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the ids of every document to new files in the shared folder, and gives what reading them finds: places and checksums."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), path, end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How well the tokens of a byte-level and of a piece vocabulary match in every document."""
    paths = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(table(spark, folder, "documents"), *paths)
