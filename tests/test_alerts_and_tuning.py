"""Alerts for silent run stages from a stream in any order, and successive halving, on made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from featurelake.models.tuning import draw_params, successive_halving
from featurelake.streaming.alerts import current_alerts, update_alerts
from featurelake.streaming.jobs import table_stream

START = dt.datetime(2024, 5, 1)


def plain_alerts(polls: list[tuple]) -> list[tuple]:
    latest = max(p[2] for p in polls)
    found = []
    for (run, stage), mine in groupby(sorted(set(polls)), key=lambda p: p[:2]):
        at = {}
        for _, _, ts, status in mine:
            at.setdefault(ts, set()).add(status)
        times = sorted(at)
        for ts, following in zip(times, times[1:] + [None]):
            alert = ts + dt.timedelta(seconds={"etl": 360, "train": 600}.get(stage, 120))
            if at[ts] == {"InProgress"} and (following is None or following > alert) and alert < latest:
                found.append((run, stage, ts, alert, following))
    return sorted(found, key=repr)


def test_alerts_equal_a_plain_search_whatever_the_order(spark, tmp_dir):
    draw = random.Random(5)
    polls = [(f"r{draw.randrange(4)}", draw.choice(["etl", "train", "deploy"]), START + dt.timedelta(seconds=60 * draw.randrange(200)),
              draw.choice(["InProgress"] * 5 + ["FAILED"])) for _ in range(260)]
    polls += polls[:20]
    draw.shuffle(polls)
    schema = "run_id string, stage string, ts timestamp, raw_status string, error string"
    done = []
    for k in range(3):  # the stream stops and resumes after each part
        part = polls[k * 100:(k + 1) * 100]
        done += part
        spark.createDataFrame([(*p, None) for p in part], schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/polls")
        update_alerts(spark, table_stream(spark, f"{tmp_dir}/polls", spark.read.parquet(f"{tmp_dir}/polls").schema),
                      f"{tmp_dir}/alerts", f"{tmp_dir}/checkpoint")
        assert sorted(map(tuple, current_alerts(spark, f"{tmp_dir}/alerts").collect()), key=repr) == plain_alerts(done)


def test_halving_beats_random_search_at_equal_cost_and_keeps_errors():
    def objective(setting: dict, budget: int) -> float:
        return abs(setting["x"] - 0.3) + 1 / budget

    settings = draw_params({"x": ("uniform", 0, 1)}, 16, seed=1)
    settings[4]["x"] = None
    grown, cost = {}, 0

    def grow(trial: int, setting: dict, budget: int) -> float:
        nonlocal cost
        cost += budget - grown.get(trial, 0)
        grown[trial] = budget
        return objective(setting, budget)

    records = successive_halving(settings, grow, (2, 4, 8, 16), parallel=1)
    assert [sum(r["budget"] == b for r in records) for b in (2, 4, 8, 16)] == [16, 8, 4, 2]
    failed = [r for r in records if r["status"] == "Failed"]
    assert [(r["trial_id"], r["budget"]) for r in failed] == [(5, 2)] and failed[0]["error"].startswith("TypeError")
    best = min(r["objective"] for r in records if r["status"] == "Completed")
    whole = draw_params({"x": ("uniform", 0, 1)}, cost // 16, seed=1)
    assert best <= min(objective(s, 16) for s in whole)
