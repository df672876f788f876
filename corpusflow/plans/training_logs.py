"""Analytics over the trainers' console lines (table ``run_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.functions import logs as _LP
from corpusflow.operators import logs as L
from corpusflow.workspace import read_table


def run_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_logs")


def parse_training_logs(spark: SparkSession, root: str) -> DataFrame:
    """Epoch, step, loss, learning rate and step time of every valid step line."""
    return L.parse_training_log(run_logs(spark, root))


def loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: step lines, loss sum and mean, and the perplexity of the mean."""
    return L.loss_summary(run_logs(spark, root))


def loss_by_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: statistics of the finite logged losses."""
    return L.loss_by_epoch(L.parse_training_log(run_logs(spark, root)))


def compare_loss_curves(spark: SparkSession, root: str) -> DataFrame:
    """Runs compared at equal steps, without the steps that a resumed run printed again."""
    return L.compare_loss_curves(L.parse_training_log(run_logs(spark, root)))


def rolling_loss(spark: SparkSession, root: str, every: int = 100, n: int = 6) -> DataFrame:
    """Per run, the trainer's trailing mean of its kept losses."""
    return L.rolling_loss(L.parse_training_log(run_logs(spark, root)), every, n)


def step_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run: time per step statistics, resumes and the highest step."""
    return L.step_time_stats(L.parse_training_log(run_logs(spark, root)))


def run_epoch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: steps logged, tokens per step, epoch time and final loss."""
    return L.epoch_report(run_logs(spark, root))


def bad_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Console lines of no known kind, for inspection."""
    return L.bad_lines(run_logs(spark, root))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_NUM = (
    "CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) "
    "WHEN lower({x}) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE "
    "WHEN lower({x}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE "
    "WHEN lower({x}) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE END"
)
_STEPS = f"""steps AS (
  SELECT * FROM (
    SELECT run_id, line_no,
      TRY_CAST(regexp_extract(line, '{_LP.STEP_LINE}', 1) AS INT) AS epoch,
      TRY_CAST(regexp_extract(line, '{_LP.STEP_LINE}', 2) AS BIGINT) AS step,
      {_NUM.format(x=f"regexp_extract(line, '{_LP.STEP_LINE}', 3)")} AS loss,
      {_NUM.format(x=f"regexp_extract(line, '{_LP.STEP_LINE}', 4)")} AS lr,
      {_NUM.format(x=f"regexp_extract(line, '{_LP.STEP_LINE}', 5)")} AS time_s
    FROM run_logs WHERE regexp_matches(line, '{_LP.STEP_LINE}'))
  WHERE epoch IS NOT NULL AND step IS NOT NULL AND loss IS NOT NULL AND lr IS NOT NULL AND time_s IS NOT NULL)"""

PARSE_TRAINING_LOGS_SQL = f"WITH {_STEPS} SELECT * FROM steps"
COMPARE_LOSS_CURVES_SQL = f"""
WITH {_STEPS},
kept AS (
  SELECT DISTINCT run_id, step, epoch, loss FROM steps s
  WHERE NOT EXISTS (FROM steps l WHERE l.run_id = s.run_id AND l.line_no > s.line_no AND l.step <= s.step)),
best AS (
  SELECT step, count(*) AS runs, min(loss) FILTER (WHERE isfinite(loss)) AS best_loss FROM kept GROUP BY step)
SELECT run_id, step, epoch, loss, runs, best_loss, CASE WHEN isfinite(loss) THEN loss - best_loss END AS gap
FROM kept JOIN best USING (step)
"""
LOSS_SUMMARY_SQL = f"""
WITH {_STEPS}, runs AS (SELECT DISTINCT run_id FROM run_logs)
SELECT r.run_id, count(s.step) AS n, sum(s.loss) AS loss_sum, sum(s.loss) / count(s.step) AS loss_mean,
       exp(sum(s.loss) / count(s.step)) AS perplexity
FROM runs r LEFT JOIN steps s USING (run_id) GROUP BY r.run_id
"""
LOSS_BY_EPOCH_SQL = f"""
WITH {_STEPS}
SELECT run_id, epoch, count(*) AS n, min(loss) AS loss_min, max(loss) AS loss_max, avg(loss) AS loss_mean,
       exp(avg(loss)) AS perplexity
FROM steps WHERE NOT isnan(loss) AND NOT isinf(loss) GROUP BY run_id, epoch
"""
ROLLING_LOSS_SQL = f"""
WITH {_STEPS}
SELECT run_id, line_no, epoch, step,
       avg(loss) OVER (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_loss
FROM steps WHERE step % 100 = 0
"""
STEP_TIME_STATS_SQL = f"""
WITH {_STEPS}, p AS (SELECT *, lag(step) OVER (PARTITION BY run_id ORDER BY line_no) AS prev FROM steps)
SELECT run_id, count(*) AS n, min(time_s) FILTER (WHERE NOT isnan(time_s)) AS time_min,
       max(time_s) FILTER (WHERE NOT isnan(time_s)) AS time_max, avg(time_s) FILTER (WHERE NOT isnan(time_s)) AS time_mean,
       count(*) FILTER (WHERE step <= prev) AS resumes, max(step) AS max_step
FROM p GROUP BY run_id
"""
_KINDS = f"""{_STEPS},
b AS (SELECT run_id, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM run_logs),
k AS (
  SELECT b.run_id, b.line_no, b.line, s.epoch, s.step,
    CASE WHEN s.step IS NOT NULL THEN 'step'
         WHEN regexp_full_match(body, '{_LP.TOKENS_LINE[1:-2]}') AND TRY_CAST(regexp_extract(body, '{_LP.TOKENS_LINE}', 1) AS BIGINT) IS NOT NULL THEN 'tokens'
         WHEN regexp_full_match(body, '{_LP.EPOCH_TIME_LINE[1:-2]}') AND ({_NUM.format(x=f"regexp_extract(body, '{_LP.EPOCH_TIME_LINE}', 1)")}) IS NOT NULL THEN 'epoch_time'
         WHEN regexp_full_match(body, '{_LP.FINAL_LINE[1:-2]}') AND ({_NUM.format(x=f"regexp_extract(body, '{_LP.FINAL_LINE}', 1)")}) IS NOT NULL THEN 'final'
    END AS kind,
    TRY_CAST(regexp_extract(body, '{_LP.TOKENS_LINE}', 1) AS BIGINT) AS tok,
    {_NUM.format(x=f"regexp_extract(body, '{_LP.EPOCH_TIME_LINE}', 1)")} AS et,
    {_NUM.format(x=f"regexp_extract(body, '{_LP.FINAL_LINE}', 1)")} AS fl
  FROM b LEFT JOIN steps s USING (run_id, line_no))"""
BAD_LOG_LINES_SQL = f"WITH {_KINDS} SELECT run_id, line_no, line FROM k WHERE kind IS NULL"
RUN_EPOCH_REPORT_SQL = f"""
WITH {_KINDS},
o AS (SELECT *, coalesce(epoch, last_value(epoch IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS ep FROM k WHERE kind IS NOT NULL)
SELECT run_id, ep AS epoch, count(step) AS step_lines, min(step) AS first_step, max(step) AS last_step,
  arg_max(tok, line_no) FILTER (WHERE kind = 'tokens') AS tokens_per_step,
  arg_max(et, line_no) FILTER (WHERE kind = 'epoch_time') AS epoch_time_s,
  arg_max(fl, line_no) FILTER (WHERE kind = 'final') AS final_loss
FROM o WHERE ep IS NOT NULL GROUP BY run_id, ep HAVING count(step) > 0
"""
STREAM_LOG_SUMMARY_SQL = f"""
WITH {_STEPS}, t AS (SELECT s.*, r.logged_at FROM steps s JOIN run_logs r USING (run_id, line_no))
SELECT run_id, count(*) AS step_lines, max(step) AS max_step, min(loss) FILTER (WHERE NOT isnan(loss)) AS min_loss,
       arg_max(loss, line_no) AS last_loss, max(logged_at) AS last_logged_at
FROM t GROUP BY run_id
"""
STREAM_STALLED_RUNS_SQL = f"""
WITH {_STEPS.replace('run_logs', 'live_logs')},
l AS (SELECT DISTINCT run_id, line_no, logged_at, starts_with(line, 'Training done.') AS done FROM live_logs),
g AS (SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at) > INTERVAL 10 MINUTE AS new FROM l),
n AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY run_id ORDER BY logged_at) AS stretch FROM g),
h AS (SELECT run_id, line_no, max(step) AS step FROM steps GROUP BY run_id, line_no),
s AS (
  SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS lines, max(step) AS last_step,
         bool_or(done) AS finished
  FROM n LEFT JOIN h USING (run_id, line_no) GROUP BY run_id, stretch)
SELECT run_id, started_at, ended_at, lines, last_step,
       (epoch_us(lead(started_at) OVER (PARTITION BY run_id ORDER BY started_at)) - epoch_us(ended_at)) / 1000000 AS silent_s,
       finished
FROM s
"""
