"""Structured Streaming jobs over arriving deliveries and assay results.

Every job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress and state under ``checkpoint``, and writes a sink that a
restart neither loses nor duplicates:

* append-only results go to a Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* of running aggregates each micro-batch hands on only the keys that it changed,
  which are merged into a keyed table with the number of the batch beside them.
  A replayed batch changes nothing, and ``read_keyed`` gives the current result.

No watermark is set where the result must include rows however late they
arrive; the state then grows with the number of distinct keys (days, features,
compound-target pairs, distinct rows), so a production deployment should use the
RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molspark.functions.store import stored
from molspark.operators.descriptors import SPARSE, with_descriptors
from molspark.operators.graph import with_molecule, with_reason
from molspark.plans.descriptor_tables import DFS8
from molspark.plans.featurize import append_descriptors
from molspark.sources.keyed import merge_keyed

#: Size of the files that a micro-batch takes together.
BATCH_BYTES = 1 << 30

COMPOUNDS_SCHEMA = T.StructType([
    T.StructField("mol_id", T.LongType()),
    T.StructField("mol_file", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("amount_mg", T.DecimalType(12, 3)),
    T.StructField("props", T.StructType([
        T.StructField("purity", T.DoubleType()),
        T.StructField("salt_form", T.StringType()),
        T.StructField("stereo_known", T.BooleanType()),
    ])),
    T.StructField("vendor_ref", T.StringType()),
])

ACTIVITIES_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("mol_id", T.LongType()),
    T.StructField("target_id", T.IntegerType()),
    T.StructField("assay_type", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("units", T.StringType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("measured_at", T.TimestampType()),
])


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``source`` as a stream, oldest file first.

    A micro-batch takes ``files_per_batch`` files or, without that, about ``BATCH_BYTES``: each one merges into the whole result,
    so many small ones would take as long as their number.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(source)


def _run(writer, checkpoint: str, until_done: bool = True):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start() \
        if until_done else writer.option("checkpointLocation", checkpoint).start()
    if until_done:
        query.awaitTermination()
    return query


def _merge_each_batch(path: str, *key: str):
    def write(batch: DataFrame, number: int) -> None:
        merge_keyed(stored(batch.withColumn("batch_number", F.lit(number).cast("long"))), path, list(key), ["batch_number"])
    return write


def featurize_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None, num_partitions: int | None = None):
    """Append one descriptor row (ids, arrival time, ECFC4, DFS8, ECFC6) per arriving row."""
    rows = read_stream(spark, source, COMPOUNDS_SCHEMA, files_per_batch)
    out = append_descriptors(rows.select("mol_id", "batch_id", "loaded_at", "mol_file"), SPARSE,
                             num_partitions=num_partitions)
    out = out.select("mol_id", "batch_id", "loaded_at", "ECFC4", "DFS8", "ECFC6")
    return _run(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def stream_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None):
    """Emit each distinct compounds row once, the first time it arrives.

    The state keeps only the row's ids and a 64-bit hash of all its columns.
    """
    rows = read_stream(spark, source, COMPOUNDS_SCHEMA, files_per_batch)
    keyed = rows.withColumn("__row_hash", F.xxhash64(*[F.col(c) for c in rows.columns]))
    out = keyed.dropDuplicates(["mol_id", "batch_id", "__row_hash"]).drop("__row_hash")
    return _run(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def delivery_windows(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None):
    """Daily registration counts by UTC day of registered_at, updated by late rows."""
    rows = read_stream(spark, source, COMPOUNDS_SCHEMA, files_per_batch).where(F.col("registered_at").isNotNull())
    distinct = rows.dropDuplicates(["mol_id", "batch_id"])
    checked = with_reason(distinct.select("mol_id", "batch_id", "registered_at", "loaded_at", "mol_file"))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("registered_at")) / F.lit(86_400_000_000.0)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("registered_at") / F.lit(86_400_000_000)).cast("int"))
    daily = checked.groupBy(utc_day.alias("day")).agg(
        F.count("*").alias("registered"),
        F.sum(F.col("mol_reason").isNotNull().cast("long")).alias("unreadable"),
        F.sum((F.col("loaded_at") > F.col("registered_at") + F.expr("INTERVAL 30 DAYS")).cast("long")).alias("arrived_late"),
        F.max(delay).alias("max_delay_days"),
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(_merge_each_batch(sink, "day"))
    return _run(writer, checkpoint)


def stream_vocabulary(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None):
    """DFS8 keys of readable arriving rows: first arrival, first mol_id then, and row count."""
    rows = read_stream(spark, source, COMPOUNDS_SCHEMA, files_per_batch)
    mols = with_descriptors(with_molecule(rows.select("mol_id", "loaded_at", "mol_file"), reason_col=None), [DFS8])
    keys = mols.select("mol_id", "loaded_at", F.explode("DFS8").alias("feature", "count"))
    vocab = keys.groupBy("feature").agg(
        F.min(F.struct("loaded_at", "mol_id")).alias("first"), F.count("*").alias("rows")
    ).select("feature", F.col("first.loaded_at").alias("first_seen"), F.col("first.mol_id").alias("first_mol_id"), "rows")
    writer = vocab.writeStream.outputMode("update").foreachBatch(_merge_each_batch(sink, "feature"))
    return _run(writer, checkpoint)


def stream_activity_labels(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None):
    """Majority activity label per compound and target; a repeated activity_id counts once."""
    rows = read_stream(spark, source, ACTIVITIES_SCHEMA, files_per_batch)
    distinct = rows.dropDuplicates(["activity_id"]).where(F.col("is_active").isNotNull())
    agg = distinct.groupBy("mol_id", "target_id").agg(
        F.count("*").alias("measurements"),
        F.sum((F.col("is_active") == 1).cast("long")).alias("actives"),
    )
    label = F.when(2 * F.col("actives") > F.col("measurements"), 1).when(2 * F.col("actives") < F.col("measurements"), 0)
    out = agg.withColumn("label", label.cast("int"))
    writer = out.writeStream.outputMode("update").foreachBatch(_merge_each_batch(sink, "mol_id", "target_id"))
    return _run(writer, checkpoint)
