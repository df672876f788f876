"""Incremental jobs over arriving crawl records and console lines.

Each job reads its input table as a file stream, writes to a checkpointed sink under the
shared job folder and runs with ``trigger(availableNow=True)``: it processes whatever has
arrived and stops. Re-running it restarts from the checkpoint, so delivered files are
never processed twice and the sink never gains duplicate rows. The function returns the
sink as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import logs as LP
from corpusflow.functions import tokens as K
from corpusflow.operators import logs as L
from corpusflow.operators import quality as Q
from corpusflow.operators.positions import BLOCK_WIDTH, dense_positions
from corpusflow.operators.vocab import PAD, special_id
from corpusflow.sources.sinks import read_written, write_part, written_parts
from corpusflow.workspace import job_folder, read_table


def _stream(spark: SparkSession, root: str, name: str, max_files: int = 1000) -> DataFrame:
    """Stream the files of one table: those in the folder ``<root>/<name>.parquet``, or, where that
    is a single file, the files of that name pattern arriving in ``root``. Files count however old
    they are, as late deliveries keep their date.

    A micro-batch takes at most ``max_files`` new files: a backlog is worked off in a few
    bounded batches rather than one micro-batch (and one commit) per file."""
    root = root.rstrip("/")
    table = f"{root}/{name}.parquet"
    stream = (
        spark.readStream.schema(spark.read.parquet(table).schema)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", "36500d")
    )
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return stream.parquet(table)
    return stream.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def _run_to_files(df: DataFrame, folder: str, partition_by=()) -> None:
    w = (
        df.writeStream.format("parquet")
        .option("path", f"{folder}/sink")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.start()
    q.awaitTermination()


def _run_batches(df: DataFrame, handle, checkpoint: str, mode: str = "append") -> None:
    """Hand each micro-batch and its number to ``handle`` until all that has arrived is done."""
    q = df.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()


def stream_shard_corpus(spark: SparkSession, root: str, world_size: int = 4, min_len: int = 200) -> DataFrame:
    """Crawl records with text of at least ``min_len`` code points, dealt to ranks by
    ``doc_id mod world_size``, appended to a rank-partitioned file sink."""
    folder = job_folder(spark, "stream_shard_corpus", root, world_size=world_size, min_len=min_len)
    s = _stream(spark, root, "crawl_docs").filter(F.length("text") >= min_len)
    out = s.select("doc_id", F.pmod("doc_id", F.lit(world_size)).cast("int").alias("rank"), "text")
    _run_to_files(out, folder, ["rank"])
    return spark.read.parquet(f"{folder}/sink").select("doc_id", "rank", "text")


def stream_clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Arriving crawl records normalised and gated; only trainable texts reach the sink."""
    folder = job_folder(spark, "stream_clean_corpus", root)
    s = _stream(spark, root, "crawl_docs").select("doc_id", "source", "text", "ingested_at")
    _run_to_files(Q.clean_and_gate(s), folder)
    return spark.read.parquet(f"{folder}/sink").select("doc_id", "source", "text", "ingested_at")


def stream_tokenize_shards(spark: SparkSession, root: str, world_size: int = 4, max_len: int = 512) -> DataFrame:
    """Arriving crawl texts as byte ids padded with [PAD] to ``max_len``, per rank."""
    pad = special_id(read_table(spark, root, "vocab"), PAD)
    folder = job_folder(spark, "stream_tokenize_shards", root, world_size=world_size, max_len=max_len)
    s = _stream(spark, root, "crawl_docs").filter(F.col("text").isNotNull())
    ids = s.select("doc_id", F.pmod("doc_id", F.lit(world_size)).cast("int").alias("rank"), K.utf8_byte_ids("text", max_len).alias("__ids"))
    out = ids.select("doc_id", "rank", K.right_pad("__ids", max_len, pad).alias("ids"), F.size("__ids").alias("n_real"))
    _run_to_files(out, folder)
    return spark.read.parquet(f"{folder}/sink").select("doc_id", "rank", "ids", "n_real")


def stream_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """A per-run summary of the step lines kept up to date as console lines arrive.

    The running aggregate lives in the checkpointed state store. Every micro-batch appends the
    complete current result under its number; readers take the latest, once per run.
    """
    folder = job_folder(spark, "stream_log_summary", root)
    lines = _stream(spark, root, "run_logs")
    steps = L.with_step_fields(lines.filter(F.col("line").rlike(LP.STEP_LINE))).filter(F.col("step").isNotNull())
    summary = steps.groupBy("run_id").agg(
        F.count("*").alias("step_lines"),
        F.max("step").alias("max_step"),
        F.min(F.when(~F.isnan("loss"), F.col("loss"))).alias("min_loss"),
        F.max_by("loss", "line_no").alias("last_loss"),
        F.max("logged_at").alias("last_logged_at"),
    )
    table = f"{folder}/summary"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    _run_batches(summary, publish, f"{folder}/checkpoint", "complete")
    published = spark.read.parquet(table)
    latest = published.join(F.broadcast(published.agg(F.max("batch_id").alias("batch_id"))), "batch_id")
    return latest.dropDuplicates(["run_id"]).select(
        "run_id", "step_lines", "max_step", "min_loss", "last_loss", "last_logged_at"
    )


def stream_training_batches(spark: SparkSession, root: str, world_size: int = 4, batch_size: int = 16) -> DataFrame:
    """Arriving crawl records with text, dealt to ranks by ``doc_id mod world_size`` and numbered there:
    rank, batch_id, slot, doc_id, text.

    A rank's batches follow on each other without gaps, so later records first fill a batch left short,
    and a written row keeps its place. Each micro-batch is one part of the sink. How many rows the
    ranks have so far is kept beside it, one small part a micro-batch as well.
    """
    folder = job_folder(spark, "stream_training_batches", root, world_size=world_size, batch_size=batch_size)
    sink, dealt = f"{folder}/batches", f"{folder}/dealt"
    rank = F.pmod("doc_id", F.lit(world_size)).cast("int").alias("rank")
    arriving = _stream(spark, root, "crawl_docs").where("text is not null").select(
        F.unhex(F.md5("_metadata.file_path")).alias("row_file"), F.col("_metadata.row_index").alias("row_no"), "doc_id", rank, "text"
    )

    def deal(batch: DataFrame, number: int) -> None:
        here, part = batch.sparkSession, f"{number:012d}"
        # A micro-batch that is repeated after an interruption keeps what it has written.
        if part not in written_parts(here, sink):
            blocks = ["row_file", F.floor(F.col("row_no") / BLOCK_WIDTH)]
            places = dense_positions(batch.drop("text", "doc_id"), ["row_file", "row_no"], within=["rank"], blocks=blocks, out="j")
            if written_parts(here, dealt):
                before = read_written(here, dealt).groupBy("rank").agg(F.sum("rows").alias("before"))
                places = places.join(F.broadcast(before), "rank", "left")  # one row a rank
                places = places.withColumn("j", F.col("j") + F.coalesce("before", F.lit(0)))
            rows = batch.drop("rank").join(places, ["row_file", "row_no"])
            write_part(rows.select(
                "rank",
                F.floor(F.col("j") / batch_size).alias("batch_id"),
                F.pmod("j", F.lit(batch_size)).cast("int").alias("slot"),
                "doc_id",
                "text",
            ), sink, part, ["rank"])
        if part not in written_parts(here, dealt):
            write_part(read_written(here, sink, [part]).groupBy("rank").agg(F.count("*").alias("rows")), dealt, part)

    _run_batches(arriving, deal, f"{folder}/checkpoint")
    return read_written(spark, sink)


def stream_stalled_runs(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Stretches in which each training run was printing, and how long it then fell silent.

    A silence of more than ``minutes`` ends a stretch. The stream keeps one small summary for every run
    and interval of that length, since lines within one never divide. A line counts where it was
    logged, however late it arrives, and once however often; so summaries are never closed. The few
    summaries of a run are joined into stretches when the result is read.
    """
    folder = job_folder(spark, "stream_stalled_runs", root, minutes=minutes)
    gap = minutes * 60_000_000
    lines = _stream(spark, root, "live_logs").select("run_id", "line_no", "logged_at", "line")
    summaries = (
        L.with_step_fields(lines)
        .groupBy("run_id", F.floor(F.unix_micros("logged_at") / gap).alias("interval"))
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.size(F.collect_set("line_no")).cast("long").alias("lines"),
            F.max("step").alias("last_step"),
            F.max(F.col("line").startswith("Training done.")).alias("finished"),
        )
    )

    def publish(batch: DataFrame, number: int) -> None:
        write_part(batch.withColumn("version", F.lit(number).cast("long")), f"{folder}/summaries", f"{number:012d}")

    _run_batches(summaries, publish, f"{folder}/checkpoint", "update")
    return L.printing_stretches(read_written(spark, f"{folder}/summaries"), gap)
