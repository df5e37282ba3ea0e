"""Random search over the settings of any MLlib estimator, with trials running side by side."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """One setting that trials vary: a number between two bounds, or one of some values.

    ``param`` may belong to the estimator itself or to any stage inside it.
    ``convert`` turns a drawn value into the parameter's own unit.
    """

    name: str
    param: Param
    between: tuple[float, float] | None = None
    among: Sequence[Any] | None = None
    convert: Callable[[Any], Any] = lambda value: value

    def draw(self, pick: random.Random) -> Any:
        return pick.choice(list(self.among)) if self.among is not None else pick.uniform(*self.between)


@dataclass
class Trial:
    name: str
    settings: dict[str, Any]
    objective: float
    model: Model


def draw_trials(settings: Sequence[Setting], max_jobs: int, seed: int) -> list[dict[str, Any]]:
    """Drawn values by setting name for each trial; the same seed draws the same ones."""
    pick = random.Random(seed)
    return [{s.name: s.draw(pick) for s in settings} for _ in range(max_jobs)]


def random_search(estimator: Estimator, settings: Sequence[Setting], train: DataFrame, measure: Callable[[Model], float],
                  max_jobs: int = 2, parallel: int = 2, seed: int = 42) -> list[Trial]:
    """Fit the estimator with randomly drawn settings and measure each model.

    ``measure`` returns the objective of a fitted model, higher being better. Up to ``parallel`` trials run
    at the same time, each as Spark jobs of its own, so that small jobs of one
    trial fill the executors that another leaves idle. Trials come back in the
    order in which they were drawn, however many run at once. An error in a trial ends the search.
    """
    drawn = draw_trials(settings, max_jobs, seed)
    fits = estimator.fitMultiple(train, [{s.param: s.convert(values[s.name]) for s in settings} for values in drawn])

    @inheritable_thread_target(train.sparkSession)
    def run_next(_) -> tuple[int, float, Model]:
        place, model = next(fits)
        return place, measure(model), model

    with ThreadPool(max(1, min(parallel, max_jobs))) as pool:
        done = sorted(pool.map(run_next, range(max_jobs), chunksize=1), key=lambda found: found[0])
    return [Trial(f"trial-{place + 1:03d}", drawn[place], objective, model) for place, objective, model in done]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """The trial with the highest objective; ties go to the smallest name."""
    return min(trials, key=lambda t: (-t.objective, t.name))
