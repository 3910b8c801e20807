"""Daily bars, related assets, equity curves and free threshold candidates."""

import datetime as dt
import random

import pytest

from candlewick.operators.equity import equity_curve
from candlewick.operators.relations import related_assets
from candlewick.operators.rollup import daily_bars
from candlewick.operators.thresholds import best_candidate
from candlewick.sources import sinks

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_daily_bars_skip_missing_values(spark):
    def bar(hours, *values):
        return ("A", START + dt.timedelta(hours=hours), *values)

    names = "open double, high double, low double, close double, volume double, marketCap double, circulatingSupply double"
    bars = spark.createDataFrame([
        bar(0, None, 5.0, 4.0, 4.5, 1.0, 7.0, None), bar(5, 3.0, 9.0, -1.0, 8.0, None, None, None),
        bar(23.9, 2.0, 1.0, 0.0, None, 2.0, None, None), bar(24, 1.0, 1.0, 1.0, 1.0, None, 1.0, 1.0)],
        f"asset string, ts timestamp, {names}")
    daily = daily_bars(bars)
    rows = sorted(tuple(r)[2:] for r in daily.collect())
    assert rows == [(1.0, 1.0, 1.0, 1.0, None, 1.0, 1.0, 1), (3.0, 9.0, -1.0, 8.0, 3.0, 7.0, None, 3)]
    assert {(r.ts.day, r.ts.hour, r.ts.minute, r.ts.second, r.ts.microsecond) for r in daily.collect()} == {
        (1, 23, 59, 59, 999000), (2, 23, 59, 59, 999000)}
    again = sorted(tuple(r)[2:9] for r in daily_bars(daily.drop("bars")).collect())
    assert again == [r[:7] for r in rows]


def test_related_assets_rank_by_strength_and_drop_weak_evidence(spark):
    rng = random.Random(5)
    own = [rng.gauss(0, 1) for _ in range(40)]
    series = {"T": own, "TWIN": own, "ALSO": own, "ANTI": [-2 * x + rng.gauss(0, .5) for x in own],
              "NOISE": [rng.gauss(0, 1) for _ in own], "FLAT": [0.0] * 40, "SHORT": own[:29],
              "GAPS": [x if i % 2 else None for i, x in enumerate(own)]}
    returns = spark.createDataFrame([(a, START + dt.timedelta(days=i), v) for a, vs in series.items()
                                     for i, v in enumerate(vs)], "asset string, ts timestamp, ret1 double")
    targets = spark.createDataFrame([("T",), ("T",)], "target string")
    rows = {r["rank"]: r for r in related_assets(returns, targets).collect()}
    assert [rows[i].other for i in range(1, 5)] == ["ALSO", "TWIN", "ANTI", "NOISE"] and len(rows) == 4
    assert rows[1].corr == pytest.approx(1) and rows[3].corr < -0.9 and rows[3].n == 40


@pytest.mark.parametrize("block_rows", [2, 3, 100])
def test_equity_curve_does_not_depend_on_blocks(spark, block_rows):
    pnl, position = [-0.01, 0.03, -0.01, -0.03, 0.01], [1, 1, -1, -1, 1]
    rows = [(1, i, p, x, 0.5) for i, (p, x) in enumerate(zip(position, pnl))]
    trades = spark.createDataFrame(rows, "run_id long, t long, position int, pnl double, ret double")
    got = sorted(equity_curve(trades, ["run_id"], ["t"], block_rows=block_rows).collect(), key=lambda r: r.t)
    assert [r.equity for r in got] == pytest.approx([-0.01, 0.02, 0.01, -0.02, -0.01])
    assert [r.drawdown for r in got] == pytest.approx([-0.01, 0, -0.01, -0.04, -0.03])
    assert [r.hold for r in got] == pytest.approx([0.5, 1, 1.5, 2, 2.5])
    assert [r.changes for r in got] == [1, 1, 2, 2, 3]


def _score(rows, thr, metric, cost):
    """The score of one threshold, worked out row by row."""
    if metric == "sharpe":
        profits, before = [], 0
        for _t, p, _y, ret in rows:
            if ret is not None:
                now = 1 if p >= thr else -1
                profits.append(now * ret - abs(now - before) * cost)
                before = now
        mean = sum(profits) / len(profits)
        return mean / (sum((x - mean) ** 2 for x in profits) / len(profits)) ** 0.5
    hits = [(p >= thr) == bool(y) for _t, p, y, _r in rows]
    if metric == "accuracy":
        return sum(hits) / len(hits)
    tp = sum(p >= thr and y == 1 for _t, p, y, _r in rows)
    wrong = len(hits) - sum(hits)
    return 2 * tp / (2 * tp + wrong) if tp else 0.0


@pytest.mark.parametrize("given", [None, [0.7, 0.2, 0.45]])
def test_best_candidate_equals_trying_each(spark, given):
    rng = random.Random(11)
    metrics = {1: "accuracy", 2: "F1", 3: "sharpe"}
    data = {run: [(t, round(rng.random(), 1), rng.randint(0, 1), rng.choice([None, rng.gauss(0, .02)]))
                  for t in range(40)] for run in metrics}
    rows = [(run, t, t, p, y, r) for run, rs in data.items() for t, p, y, r in rs]
    rows += [(4, t, t, 0.3, 1, 0.1) for t in range(3)] + [(5, 0, 0, 0.3, None, 0.1)]
    table = spark.createDataFrame(rows, "run_id long, ts long, pred_id long, prob_cal double, y int, ret double")
    runs = spark.createDataFrame([(r, m, 0.001) for r, m in (metrics | {4: "f1", 5: "f1"}).items()],
                                 "run_id long, threshold_metric string, cost double")
    got = {r.run_id: (r.thr, r.score) for r in best_candidate(table, runs, given).collect()}
    assert got.pop(4) == (0.5, None)
    assert set(got) == set(metrics)
    for run, metric in metrics.items():
        tried = sorted(given or {p for _t, p, _y, _r in data[run]} | {1.0})
        scores = [_score(data[run], thr, metric.lower(), 0.001) for thr in tried]
        first = next(thr for thr, s in zip(tried, scores) if s > max(scores) - 1e-9)
        assert got[run] == (first, pytest.approx(max(scores)))


def test_prediction_logs_of_all_targets_are_written_by_one_job(spark, tmp_path):
    # Made-up runs of two targets; one of their names needs quotes in a header.
    rows = spark.createDataFrame([(1, "A", 3, 5.5, 1), (1, "A", 2, None, 0), (2, "B,C", 2, 7.0, None), (3, "A", 2, 1e-7, 1)],
                                 "run_id long, asset string, day int, target_close double, y_true int").selectExpr(
        "run_id", "asset", "make_timestamp(2024, 1, day, 0, 0, 0) timestamp", "target_close", "y_true", "1 y_pred", "0.5D prob",
        "0.25D log_return", "1 long_signal", "0.25D pnl_signal")
    written = sinks.write_prediction_logs(rows, f"{tmp_path}/logs")
    assert written == [f"{tmp_path}/logs/target=A", f"{tmp_path}/logs/target=B,C"]
    text = {f.parent.relative_to(tmp_path / "logs").as_posix(): f.read_text().splitlines() for f in (tmp_path / "logs").rglob("*.csv")}
    rest = "y_true,y_pred,prob,log_return,long_signal,pnl_signal"
    assert text == {
        "target=A/run_id=1": [f"timestamp,A_close,{rest}", "2024-01-02T00:00:00.000Z,,0,1,0.5,0.25,1,0.25", "2024-01-03T00:00:00.000Z,5.5,1,1,0.5,0.25,1,0.25"],
        "target=A/run_id=3": [f"timestamp,A_close,{rest}", "2024-01-02T00:00:00.000Z,1.0E-7,1,1,0.5,0.25,1,0.25"],
        "target=B,C/run_id=2": [f'timestamp,"B,C_close",{rest}', "2024-01-02T00:00:00.000Z,7.0,,1,0.5,0.25,1,0.25"]}
