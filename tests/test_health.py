"""Health aggregates against brute-force Python models."""

from __future__ import annotations

import pytest

from chainkeep.operators.health import HISTOGRAM_BOUNDS, lag_alerts, processing_time_histogram
from chainkeep.schemas import BLOCK_EVENTS, FINALITY_TICKS
from chainkeep.sources.landed import read_table

from .conftest import DATA_ROOT, data_folder


def sequential_lag_alerts(ticks, safe_depth=12):
    """The rule as written: walk each run in seq order, remembering the last advancing h."""
    out = []
    by_run = {}
    for t in sorted(set(ticks), key=lambda r: (r[0], r[1])):
        by_run.setdefault(t[0], []).append(t)
    for run, rows in by_run.items():
        finality = 0
        for run_id, seq, tip, checkpoint in rows:
            h = tip - safe_depth
            if h > 0 and h > finality:
                finality = h
                if checkpoint is not None and tip - checkpoint > 2 * safe_depth:
                    out.append((run_id, seq, tip, checkpoint, tip - checkpoint))
    return sorted(out)


def test_lag_edges(spark):
    rows = [("r", 1, 100, 76), ("r", 2, 101, 76), ("r", 3, 101, 70), ("r", 4, 5, None), ("r", 5, 150, None),
            ("s", 1, 10, 0), ("s", 2, 40, 10), ("s", 3, 30, 1)]
    got = sorted(tuple(r) for r in lag_alerts(spark.createDataFrame(rows, FINALITY_TICKS)).collect())
    assert got == sequential_lag_alerts(rows)
    assert ("r", 1, 100, 76, 24) not in got and ("r", 2, 101, 76, 25) in got
    assert not any(r[1] == 3 and r[0] == "r" for r in got)          # unchanged tip never alerts


@pytest.mark.parametrize("folder", [f for f in ("sf0.001", "sf0.01", "odd") if (DATA_ROOT / f).is_dir()])
def test_lag_alerts_equal_sequential_model(spark, folder):
    ticks = read_table(spark, data_folder(folder), "finality_ticks")
    rows = [tuple(r) for r in ticks.collect()]
    got = sorted(tuple(r) for r in lag_alerts(ticks).collect())
    assert got == sequential_lag_alerts(rows)
    small_chunks = sorted(tuple(r) for r in lag_alerts(ticks, seq_chunk=7).collect())
    assert small_chunks == got


def test_histogram_matches_python(spark):
    events = read_table(spark, data_folder("sf0.01"), "block_events")
    durations = [r.duration_s for r in events.collect()]
    got = {r.le: r for r in processing_time_histogram(events).collect()}
    assert list(got) == HISTOGRAM_BOUNDS
    for b in HISTOGRAM_BOUNDS:
        bound = float("inf") if b == "+Inf" else float(b)
        assert got[b].cumulative == sum(1 for d in durations if d <= bound)
        assert got[b]["count"] == len(durations)
        assert got[b].sum_s == pytest.approx(sum(durations))


def test_histogram_on_empty_table(spark):
    got = processing_time_histogram(spark.createDataFrame([], BLOCK_EVENTS)).collect()
    assert len(got) == 12 and all(r.cumulative == 0 and r["count"] == 0 and r.sum_s == 0.0 for r in got)
