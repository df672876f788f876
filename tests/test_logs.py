"""Training-log parsing and summaries on hand-made console lines."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from corpusflow.operators import logs as L
from corpusflow.operators.ordered import carry_forward, number_within, trailing
from corpusflow.plans import training_logs
from tests.conftest import rows

# Console lines made up for the test, in the trainer's formats.
LINES = [
    "epoch 0 step 0 loss 3.0000 lr = 0.0 time = 0.5",
    "epoch 0 step 100 loss 2.0000 lr = 9.6e-05 time = 0.25\r",
    "Tokens/step = 16384",
    "Epoch time: 12.5\r",
    "epoch 1 step 200 loss 1.0000 lr = 0.0001 time = 0.75",
    "Training done.  Final loss: 0.9",
    "epoch 1 step 300 loss nan lr = 0.0001 time = nan",
    "epoch 1 step 300 loss abc lr = 0.1 time = 1",
    "epoch 1 step 3",
    "RuntimeError: out of memory",
    "epoch 99999999999 step 1 loss 1 lr = 1 time = 1",
]


def log_table(tables, lines, run="r"):
    n = len(lines)
    return tables(
        run_logs=pd.DataFrame(
            {"run_id": [run] * n, "line_no": range(n), "logged_at": pd.Timestamp("2023-01-01"), "line": lines}
        )
    )


def test_parse_and_summary(spark, tables):
    root = log_table(tables, LINES[:6])
    parsed = rows(training_logs.parse_training_logs(spark, root))
    assert [r[3] for r in parsed] == [0, 100, 200]
    assert parsed[1][4:] == (2.0, 9.6e-05, 0.25)
    (run, n, s, mean, ppl), = rows(training_logs.loss_summary(spark, root))
    assert (n, s, mean) == (3, 6.0, 2.0) and abs(ppl - 7.389056) < 1e-6


def test_odd_lines(spark, tables):
    root = log_table(tables, LINES)
    parsed = rows(training_logs.parse_training_logs(spark, root))
    assert len(parsed) == 4 and math.isnan(parsed[-1][4])
    bad = sorted(r[1] for r in rows(training_logs.bad_log_lines(spark, root)))
    assert bad == [7, 8, 9, 10]
    rep = rows(training_logs.run_epoch_report(spark, root))
    assert rep == [("r", 0, 2, 0, 100, 16384, 12.5, None), ("r", 1, 2, 200, 300, None, None, 0.9)]
    (_, n, s, mean, ppl), = rows(training_logs.loss_summary(spark, root))
    assert n == 4 and math.isnan(s) and math.isnan(ppl)


def test_run_without_step_lines(spark, tables):
    root = log_table(tables, ["Tokens/step = 5"])
    assert rows(training_logs.loss_summary(spark, root)) == [("r", 0, None, None, None)]


def test_rolling_six_values(spark, tables):
    lines = [f"epoch {i // 4} step {100 * i} loss {i + 1} lr = 0 time = 1" for i in range(8)]
    root = log_table(tables, lines)
    got = [r[4] for r in rows(training_logs.rolling_loss(spark, root))]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4.5, 5.5]


def test_block_helpers_cross_block_edges(spark):
    """With a block width of 3 most windows cross blocks; results equal plain windows."""
    data = [("r", i, float(i), (i if i % 3 == 0 else None)) for i in range(11)]
    df = spark.createDataFrame(data, "run_id string, line_no long, x double, e long")
    idx = number_within(df, ["run_id"], "line_no", "k", width=3)
    got = sorted(rows(
        trailing(idx, ["run_id"], "k", 2, {"m": lambda w: F.avg("x").over(w.rowsBetween(-2, 0))}, width=3),
        "line_no", "m",
    ))
    assert got == [(i, sum(range(max(0, i - 2), i + 1)) / (i + 1 - max(0, i - 2))) for i in range(11)]
    cf = sorted(rows(carry_forward(df, ["run_id"], "line_no", F.col("e"), "prev", width=2), "line_no", "prev"))
    assert cf == [(i, None if i == 0 else 3 * ((i - 1) // 3)) for i in range(11)]


def test_with_line_kinds_schema(spark, tables):
    root = log_table(tables, LINES[:3])
    df = L.with_line_kinds(spark.read.parquet(f"{root}/run_logs.parquet"))
    assert [r.kind for r in df.orderBy("line_no").collect()] == ["step", "step", "tokens"]
