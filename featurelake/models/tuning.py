"""Budgeted random search over a parameter space, trials run a few at a time.

Each trial is a distributed fit (MLlib), so trials share the cluster; a small
driver thread pool bounds how many run at once.  Draws come from a seeded
generator, so the same seed gives the same trials (Bergstra and Bengio, 2012).
Successive halving gives all trials a small budget first and only the better
half a larger one, again and again (Jamieson and Talwalkar, 2016).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession

TRIALS_SCHEMA = ("trial_id int, params map<string,string>, status string, objective double, "
                 "model_path string, is_best boolean")


def draw_params(space: Mapping[str, tuple], trials: int, seed: int) -> list[dict]:
    """``trials`` parameter sets; a range is ``("uniform", lo, hi)``, ``("int", lo, hi)`` or ``("choice", [..])``."""
    rng = np.random.default_rng(seed)
    columns = {}
    for name, spec in space.items():
        kind = spec[0]
        if kind == "uniform":
            columns[name] = [float(v) for v in rng.uniform(spec[1], spec[2], trials)]
        elif kind == "int":
            columns[name] = [int(v) for v in rng.integers(spec[1], spec[2] + 1, trials)]
        elif kind == "choice":
            columns[name] = [spec[1][int(i)] for i in rng.integers(0, len(spec[1]), trials)]
        else:
            raise ValueError(f"unknown range kind {kind!r}")
    return [{name: values[i] for name, values in columns.items()} for i in range(trials)]


def random_search(spark: SparkSession, space: Mapping[str, tuple],
                  run_trial: Callable[[int, dict], tuple[float, str]], trials: int = 4, parallel: int = 2,
                  seed: int = 42) -> DataFrame:
    """Run ``run_trial(trial_id, params) -> (objective, model_path)`` for seeded draws; minimize the objective.

    A trial that raises is ``Failed`` with no objective or model.  Returns one
    row per trial; ``is_best`` marks the completed trial with the least
    objective (ties to the lower trial_id).
    """
    params = draw_params(space, trials, seed)

    def attempt(i: int):
        try:
            objective, path = run_trial(i + 1, params[i])
            if objective is None or objective != objective:
                return i + 1, "Failed", None, None
            return i + 1, "Completed", float(objective), path
        except Exception:
            return i + 1, "Failed", None, None

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(attempt, range(trials)))
    done = [r for r in results if r[1] == "Completed"]
    best = min(done, key=lambda r: (r[2], r[0]))[0] if done else None
    rows = [(t, {k: str(v) for k, v in params[t - 1].items()}, status, obj, path, t == best)
            for t, status, obj, path in results]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def successive_halving(params: Sequence[dict], grow: Callable[[int, dict, int], float], budgets: Sequence[int],
                       parallel: int = 4) -> list[dict]:
    """Grow all trials to the first budget, the better half of them to the next one, and so on to the last.

    ``grow(trial_id, params, budget)`` brings a trial up to ``budget``, going on from where it stood, and returns its
    objective, which is minimized (ties go to the lower trial_id).  Returns one record per trial and budget:
    ``trial_id, budget, status, objective, error``.  A trial that raises or has no number as its objective is
    ``Failed``, with the reason in ``error``, and doesn't go on.
    """
    def attempt(trial: int, budget: int) -> dict:
        record = {"trial_id": trial, "budget": budget, "status": "Failed", "objective": None, "error": None}
        try:
            objective = grow(trial, params[trial - 1], budget)
        except Exception as error:  # whatever a trial raises is its result
            return record | {"error": f"{type(error).__name__}: {error}"}
        if objective is None or math.isnan(objective):
            return record | {"error": "the objective is not a number"}
        return record | {"status": "Stopped", "objective": float(objective)}

    records, going = [], list(range(1, len(params) + 1))
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for k, budget in enumerate(budgets):
            tried = list(pool.map(attempt, going, [budget] * len(going)))
            records += tried
            good = sorted((r for r in tried if r["status"] != "Failed"), key=lambda r: (r["objective"], r["trial_id"]))
            last = k == len(budgets) - 1
            promoted = good if last else good[:max(1, len(params) >> (k + 1))]
            for record in promoted:
                record["status"] = "Completed" if last else "Promoted"
            going = sorted(r["trial_id"] for r in promoted)
    return records
