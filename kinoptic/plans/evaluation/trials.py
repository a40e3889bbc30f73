"""Sample hyperparameters for the next trials of each sweep."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.models import search
from kinoptic.plans.fundus.dataset import SEED
from kinoptic.plans.fundus.training import CNN_SPACE
from kinoptic.sources.tables import read_table

# Search space: the number of training steps, followed by the CNN hyperparameters.
TRIAL_SPACE = {
    "total_steps": search.choice(25000, 30000, 35000, 40000, 45000),
    **CNN_SPACE,
}


def sample_trials(
    spark: SparkSession,
    data_dir: str,
    *,
    space: Mapping[str, search.Range] = TRIAL_SPACE,
    n_trials: int = 40,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``n_trials`` reproducible hyperparameter sets for each sweep in ``train_runs``."""
    sweeps = (
        read_table(spark, data_dir, "train_runs").select("sweep_id").dropna().distinct()
    )
    trials = sweeps.withColumn(
        "trial_no", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1)))
    )
    return search.draw_parameters(trials, space, seed)
