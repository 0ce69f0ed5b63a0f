"""Random search over model families for the pooled model with the lowest held-out RMSE.

The median stopping rule (Golovin et al. 2017) is applied after every boosting step: a trial is
pruned as soon as its best error so far is worse than the median of earlier completed trials.
"""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from packcast.domain import SEED
from packcast.models.bins import BinnedMatrix
from packcast.models.boosting import held_out_errors
from packcast.models.linear import Linear, Moments
from packcast.models.settings import Boosting
from packcast.models.training import TrainingSet
from packcast.operators.ranking import flag_best_candidate
from packcast.runtime import map_concurrently, create_local_df, run_concurrently, stored
from packcast.sources.journal import Journal
from packcast.sources.tables import fingerprint

log = logging.getLogger(__name__)

STEPS_PER_TRIAL = 10

# Nothing is pruned until this many trials are complete.
STARTUP_TRIALS = 5

# An interrupted search loses at most this many finished trials.
_TRIALS_PER_CHECKPOINT = 10

_CURVE_SCHEMA = (
    "trial_no int, step_no int, family string, params map<string,string>, rmse double,"
    " median_rmse double, state string"
)


def sample_trial_params(
    trial_no: int, n_steps: int, seed: int = SEED
) -> Boosting | Linear:
    """Sample a trial's hyperparameters, alternating between tree and linear models.

    The penalties, learning rate and minimum gain are log-uniform in 1e-8..1.
    """
    rng = random.Random(f"{seed}:{trial_no}")
    l1, l2, learning_rate, min_gain = (10 ** rng.uniform(-8, 0) for _ in range(4))
    if trial_no % 2:
        return Linear(l1, l2, n_steps)
    depth = rng.randint(1, 9)
    return Boosting(
        n_steps, depth, learning_rate=learning_rate, min_gain=min_gain, l1=l1, l2=l2
    )


def compute_learning_curves(
    training: TrainingSet,
    held_out: TrainingSet,
    path: str,
    n_trials: int,
    n_steps: int = STEPS_PER_TRIAL,
) -> DataFrame:
    """Run the search and return ``rmse`` and ``median_rmse`` for each trial and executed step.

    A step adds one tree or updates every linear weight once. ``state`` is ``complete`` or
    ``pruned``, and ``is_best`` flags the completed trial with the lowest final RMSE. The curves are
    checkpointed to ``path``, and a restarted search resumes from them.
    """
    spark = training.rows.sparkSession
    # Fingerprints, bin edges, bins and moments each scan the rows. Materialise them first, or every
    # scan repeats the key-encoding joins and sends the ordinals through the driver again.
    training, held_out = map_concurrently(
        spark,
        lambda dataset: replace(dataset, rows=stored(dataset.rows)),
        [training, held_out],
    )
    fingerprints = map_concurrently(spark, fingerprint, [training.rows, held_out.rows])
    journal = Journal.open(
        spark, path, ["trial_no", "step_no"], _CURVE_SCHEMA, (fingerprints, n_steps)
    )
    rows = [row for row in journal.rows() if row.trial_no < n_trials]
    completed_rmses = [row.rmse for row in rows if row.state == "complete"]
    pending = range(rows[-1].trial_no + 1 if rows else 0, n_trials)
    unsaved_rows = []
    trial_data = _TrialData.prepare(training, held_out) if pending else None
    for trial_no in pending:
        settings, medians = sample_trial_params(trial_no, n_steps), [None] * n_steps
        if len(completed_rmses) >= STARTUP_TRIALS * n_steps:
            medians = [
                median(completed_rmses[step::n_steps]) for step in range(n_steps)
            ]
        curve = trial_data.run(settings, medians)
        state = "pruned" if _should_prune(curve, medians) else "complete"
        completed_rmses += curve if state == "complete" else []
        family = "linear" if isinstance(settings, Linear) else "tree"
        params = {name: str(value) for name, value in asdict(settings).items()}
        for step_no, metrics in enumerate(zip(curve, medians), 1):
            unsaved_rows.append((trial_no, step_no, family, params, *metrics, state))
        if (trial_no + 1) % _TRIALS_PER_CHECKPOINT == 0 or trial_no == pending[-1]:
            journal.record(f"trial{trial_no}", unsaved_rows)
            rows, unsaved_rows = rows + unsaved_rows, []
    curves_df = create_curves_df(spark, rows)
    log.info(
        "The best trial is %s", summarise_trials(curves_df).where("is_best").first()
    )
    return curves_df


def create_curves_df(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a :func:`compute_learning_curves` result from recorded steps; empty by default."""
    final_rmse = max_by(when(col("state") == "complete", col("rmse")), "step_no")
    return flag_best_candidate(
        create_local_df(spark, rows, _CURVE_SCHEMA), "trial_no", final_rmse
    )


def summarise_trials(curves_df: DataFrame) -> DataFrame:
    """Return one row per trial of :func:`compute_learning_curves`; ``rmse`` is null if pruned."""
    last_step_df = curves_df.groupBy("trial_no").agg(
        max_by(struct("*"), "step_no").alias("last")
    )
    rmse = when(col("state") == "complete", col("rmse")).alias("rmse")
    return last_step_df.select("last.*").select(
        "trial_no", "family", "params", "state", rmse, "is_best"
    )


@dataclass(frozen=True)
class _TrialData:
    """Inputs shared by all trials: binned rows for tree models and moments for linear models."""

    matrix: BinnedMatrix
    of_training: Moments
    of_held_out: Moments
    n_held_out: int

    @classmethod
    def prepare(cls, training: TrainingSet, held_out: TrainingSet) -> _TrialData:
        prepared = run_concurrently(
            training.rows.sparkSession,
            lambda: BinnedMatrix.of(training, held_out),
            lambda: Moments.of(training),
            lambda: Moments.of(replace(training, rows=held_out.rows)),
        )
        return cls(*prepared, held_out.n_rows)

    def run(
        self, settings: Boosting | Linear, medians: Sequence[float | None]
    ) -> list[float]:
        """Return the held-out RMSE after each step, stopping early if the trial is pruned."""
        n_held_out, curve = self.n_held_out, []
        if isinstance(settings, Linear):
            for coefficients in self.of_training.steps(settings):
                curve.append(self.of_held_out.rmse(coefficients))
                if _should_prune(curve, medians):
                    break
            return curve

        def to_rmse(sse_curve: Sequence[float]) -> list[float]:
            return [math.sqrt(sse / n_held_out) for sse in sse_curve]

        def get_step_limit(sse_curve: Sequence[float]) -> int:
            return len(sse_curve) + (not _should_prune(to_rmse(sse_curve), medians))

        return to_rmse(held_out_errors(self.matrix, settings, get_step_limit))


def _should_prune(curve: Sequence[float], medians: Sequence[float | None]) -> bool:
    return (
        bool(curve)
        and (cutoff := medians[len(curve) - 1]) is not None
        and min(curve) > cutoff
    )
