"""Training-log analytics: parse console lines of many runs and summarise them.

Runs are never windowed as a whole: order-dependent steps go through the block-wise helpers
of :mod:`corpusflow.operators.ordered`, so one very long run is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import logs as L
from corpusflow.operators.ordered import carry_forward, number_within, trailing
from corpusflow.operators.positions import BLOCK_WIDTH
from corpusflow.operators.quality import bind

STEP_COLUMNS = ["run_id", "line_no", "epoch", "step", "loss", "lr", "time_s"]


def with_step_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add epoch, step, loss, lr, time_s; all null unless the line is a valid step line.

    The step pattern runs once per line: its first match is bound to one column and split
    at its single spaces (no field holds whitespace), instead of one regex scan per field.
    """
    bound = bind(df, "__p", F.split(F.regexp_substr(F.col(line), F.lit(L.STEP_LINE)), " "))

    def part(i: int):
        return F.element_at(F.col("__p"), i)

    epoch = part(2).try_cast("int")
    step = part(4).try_cast("long")
    loss, lr, t = (L.parse_number(part(i)) for i in (6, 9, 12))
    ok = epoch.isNotNull() & step.isNotNull() & loss.isNotNull() & lr.isNotNull() & t.isNotNull()
    out = bound.withColumn("__ok", ok)
    for name, expr in [("epoch", epoch), ("step", step), ("loss", loss), ("lr", lr), ("time_s", t)]:
        out = out.withColumn(name, F.when(F.col("__ok"), expr))
    return out.drop("__ok", "__p")


def parse_training_log(df: DataFrame) -> DataFrame:
    """One row per valid step line: run_id, line_no, epoch, step, loss, lr, time_s."""
    return with_step_fields(df).filter(F.col("step").isNotNull()).select(*STEP_COLUMNS)


def loss_summary(lines: DataFrame) -> DataFrame:
    """Per run with any line: step-line count, loss sum and mean, perplexity exp(mean).

    NaN and infinite losses propagate; a run without step lines gets n = 0 and nulls.
    """
    parsed = with_step_fields(lines.select("run_id", "line"))
    agg = parsed.groupBy("run_id").agg(
        F.count("step").alias("n"), F.sum(F.when(F.col("step").isNotNull(), F.col("loss"))).alias("loss_sum")
    )
    mean = F.try_divide(F.col("loss_sum"), F.col("n").cast("double"))
    return agg.select(
        "run_id",
        "n",
        "loss_sum",
        mean.alias("loss_mean"),
        F.exp(mean).alias("perplexity"),
    )


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def loss_breakdowns(steps: DataFrame) -> DataFrame:
    """Step lines whose loss is NaN or infinite while that of the run's previous step line was finite,
    or there is none."""
    numbered = number_within(steps, ["run_id"], "line_no", "__i")
    before = trailing(numbered, ["run_id"], "__i", 1, {"__before": lambda spec: F.lag("loss").over(spec)})
    turned = ~_finite(F.col("loss")) & (F.col("__before").isNull() | _finite(F.col("__before")))
    return before.where(turned).select(*STEP_COLUMNS)


def printing_stretches(summaries: DataFrame, gap_micros: int) -> DataFrame:
    """Join the summaries of a run's intervals to stretches without a silence longer than ``gap_micros``.

    Of several summaries of an interval the one of the highest ``version`` counts. A run has few
    intervals (six an hour if they take ten minutes), however many lines it prints."""
    fields = ["started_at", "ended_at", "lines", "last_step", "finished"]
    latest = summaries.groupBy("run_id", "interval").agg(F.max_by(F.struct(*fields), "version").alias("s")).select("run_id", "s.*")
    in_order = Window.partitionBy("run_id").orderBy("started_at")
    silence = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    marked = latest.withColumn("new", F.coalesce(silence > gap_micros, F.lit(True)).cast("int"))
    stretches = marked.withColumn("stretch", F.sum("new").over(in_order)).groupBy("run_id", "stretch").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("lines").alias("lines"),
        F.max("last_step").alias("last_step"),
        F.max("finished").alias("finished"),
    )
    until = F.unix_micros(F.lead("started_at").over(in_order)) - F.unix_micros("ended_at")
    return stretches.select(
        "run_id", "started_at", "ended_at", "lines", "last_step", (until / 1_000_000).alias("silent_s"), "finished"
    )


def loss_by_epoch(steps: DataFrame) -> DataFrame:
    """Per (run, epoch) with a finite loss: n, min, max, mean and exp(mean) of finite losses."""
    fin = steps.filter(_finite(F.col("loss")))
    agg = fin.groupBy("run_id", "epoch").agg(
        F.count("*").alias("n"),
        F.min("loss").alias("loss_min"),
        F.max("loss").alias("loss_max"),
        F.avg("loss").alias("loss_mean"),
    )
    return agg.withColumn("perplexity", F.exp("loss_mean"))


def compare_loss_curves(steps: DataFrame, width: int = BLOCK_WIDTH) -> DataFrame:
    """Every run's real loss at each step beside the lowest finite loss of all runs at that step.

    A resumed run goes back and prints steps again, so a line counts only if every later line of its
    run has a higher step. That is judged in blocks of ``width`` lines, with the lowest step of all
    later blocks, so a long run is spread over many tasks.
    """
    blocked = steps.withColumn("__blk", F.floor(F.col("line_no") / width))
    lowest = blocked.groupBy("run_id", "__blk").agg(F.min("step").alias("__low"))
    # Negated order: what comes later in the run precedes the row, which Spark sums up in one pass.
    later_blocks = Window.partitionBy("run_id").orderBy(-F.col("__blk")).rangeBetween(Window.unboundedPreceding, -1)
    later_lines = Window.partitionBy("run_id", "__blk").orderBy(-F.col("line_no")).rangeBetween(Window.unboundedPreceding, -1)
    after = lowest.select("run_id", "__blk", F.min("__low").over(later_blocks).alias("__after"))
    judged = blocked.join(after, ["run_id", "__blk"]).withColumn(
        "__next", F.least(F.min("step").over(later_lines), F.col("__after"))
    )
    kept = judged.where("__next is null or step < __next").dropDuplicates(["run_id", "step"])
    at_step = Window.partitionBy("step")
    finite = F.when(_finite(F.col("loss")), F.col("loss"))
    return kept.select(
        "run_id",
        "step",
        "epoch",
        "loss",
        F.count("*").over(at_step).alias("runs"),
        F.min(finite).over(at_step).alias("best_loss"),
        (finite - F.min(finite).over(at_step)).alias("gap"),
    )


def rolling_loss(steps: DataFrame, every: int = 100, n: int = 6) -> DataFrame:
    """The trainer's trailing loss: steps that are multiples of ``every``, each averaged with
    up to ``n - 1`` earlier kept steps of the run (ordered by line_no, across epochs)."""
    kept = steps.filter(F.pmod(F.col("step"), F.lit(every)) == 0)
    idx = number_within(kept, ["run_id"], "line_no", "__k")
    res = trailing(
        idx,
        ["run_id"],
        "__k",
        n - 1,
        {"rolling_loss": lambda w: F.avg("loss").over(w.rowsBetween(-(n - 1), 0))},
    )
    return res.select("run_id", "line_no", "epoch", "step", "rolling_loss")


def step_time_stats(steps: DataFrame) -> DataFrame:
    """Per run: step-line count, time per step (min, max, mean of non-NaN values), the
    number of times the step did not increase over the previous step line, and max step."""
    idx = number_within(steps, ["run_id"], "line_no", "__k")
    with_prev = trailing(
        idx, ["run_id"], "__k", 1, {"__prev": lambda w: F.lag("step", 1).over(w)}
    )
    t = F.when(~F.isnan("time_s"), F.col("time_s"))
    return with_prev.groupBy("run_id").agg(
        F.count("*").alias("n"),
        F.min(t).alias("time_min"),
        F.max(t).alias("time_max"),
        F.avg(t).alias("time_mean"),
        F.count(F.when(F.col("step") <= F.col("__prev"), 1)).alias("resumes"),
        F.max("step").alias("max_step"),
    )


def with_line_kinds(lines: DataFrame) -> DataFrame:
    """Classify each line: 'step', 'tokens', 'epoch_time', 'final' or null (unknown),
    with the parsed fields of each kind."""
    parsed = bind(with_step_fields(lines), "__body", L.without_trailing_cr(F.col("line")))
    body = F.col("__body")
    tokens = F.regexp_extract(body, L.TOKENS_LINE, 1).try_cast("long")
    ep_time = L.parse_number(F.regexp_extract(body, L.EPOCH_TIME_LINE, 1))
    final = L.parse_number(F.regexp_extract(body, L.FINAL_LINE, 1))
    tok_ok = body.rlike(L.TOKENS_LINE) & tokens.isNotNull()
    time_ok = body.rlike(L.EPOCH_TIME_LINE) & ep_time.isNotNull()
    final_ok = body.rlike(L.FINAL_LINE) & final.isNotNull()
    kind = (
        F.when(F.col("step").isNotNull(), "step")
        .when(tok_ok, "tokens")
        .when(time_ok, "epoch_time")
        .when(final_ok, "final")
    )
    return (
        parsed.withColumn("kind", kind)
        .withColumn("tokens_per_step", F.when(F.col("kind") == "tokens", tokens))
        .withColumn("epoch_time_s", F.when(F.col("kind") == "epoch_time", ep_time))
        .withColumn("final_loss", F.when(F.col("kind") == "final", final))
        .drop("__body")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines of no known kind: run_id, line_no, line as stored."""
    return with_line_kinds(lines).filter(F.col("kind").isNull()).select("run_id", "line_no", "line")


def epoch_report(lines: DataFrame) -> DataFrame:
    """Per (run, epoch) with a step line: step count, first/last step, the last reported
    tokens per step and epoch time, and the final loss, where summary lines belong to the
    epoch of the nearest earlier step line of their run."""
    kinds = with_line_kinds(lines).filter(F.col("kind").isNotNull())
    owned = carry_forward(kinds, ["run_id"], "line_no", F.col("epoch"), "__owner")
    owned = owned.withColumn(
        "__epoch", F.when(F.col("kind") == "step", F.col("epoch")).otherwise(F.col("__owner"))
    ).filter(F.col("__epoch").isNotNull())
    order = F.col("line_no")
    agg = owned.groupBy("run_id", "__epoch").agg(
        F.count("step").alias("step_lines"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.max_by("tokens_per_step", F.when(F.col("kind") == "tokens", order)).alias("tokens_per_step"),
        F.max_by("epoch_time_s", F.when(F.col("kind") == "epoch_time", order)).alias("epoch_time_s"),
        F.max_by("final_loss", F.when(F.col("kind") == "final", order)).alias("final_loss"),
    )
    return agg.filter(F.col("step_lines") > 0).select(
        "run_id",
        F.col("__epoch").alias("epoch"),
        "step_lines",
        "first_step",
        "last_step",
        "tokens_per_step",
        "epoch_time_s",
        "final_loss",
    )
