"""Model definitions and training budgets available to jobs."""

import os
from dataclasses import dataclass, replace

from pyspark.ml import Estimator

from loanflow.ml.boosting import BoostedTrees, BoostingSettings
from loanflow.ml.ensembles import Bagging, Blending, Stacking
from loanflow.ml.forest import Forest, ForestSettings
from loanflow.ml.selection import FeatureSelectionEstimator


@dataclass(frozen=True)
class Budget:
    """Tree hyperparameters for each training mode.

    Attributes:
        stopped: settings for a single boosted model with early stopping on a holdout set.
        bagged: settings for five boosted models, each with early stopping on its own fold.
        fixed: settings for a boosted model trained for a fixed number of rounds, with no holdout.
    """

    stopped: BoostingSettings
    bagged: BoostingSettings
    fixed: BoostingSettings
    forest: ForestSettings

    def first_level(self) -> dict[str, Estimator]:
        """Return the base estimators for stacking, keyed by output column."""
        return {
            "boosted_probs": BoostedTrees(self.fixed),
            "forest_probs": Forest(self.forest),
        }

    def estimators(self) -> dict[str, Estimator]:
        bagging = Bagging(BoostedTrees(self.bagged))
        return {
            "forest": Forest(self.forest),
            "boosted": BoostedTrees(self.fixed),
            "bagged": bagging,
            "selected": FeatureSelectionEstimator(bagging, self.stopped),
            "blended": Blending(self.fixed),
            "stacked": Stacking(self.first_level(), BoostedTrees(self.fixed)),
        }

    def estimator(self, name: str) -> Estimator:
        estimators = self.estimators()
        if name not in estimators:
            raise ValueError(
                f"Unknown model {name!r}; choose one of {', '.join(estimators)}"
            )
        return estimators[name]


# Train with a low learning rate until the validation score stops improving.
THOROUGH = Budget(
    stopped=BoostingSettings(patience=20),
    bagged=BoostingSettings(patience=100),
    fixed=BoostingSettings(learning_rate=0.1, max_rounds=100),
    forest=ForestSettings(),
)

_QUICK_BOOSTING = BoostingSettings(
    learning_rate=0.2, max_rounds=100, patience=3, stage_rounds=5, max_bins=16
)

# A high learning rate and aggressive early stopping give most of the gain in far fewer passes.
QUICK = Budget(
    stopped=_QUICK_BOOSTING,
    bagged=_QUICK_BOOSTING,
    fixed=replace(_QUICK_BOOSTING, learning_rate=0.5, max_rounds=4, stage_rounds=2),
    forest=ForestSettings(trees=8, max_depth=6, max_bins=16, column_sample="onethird"),
)

BUDGETS = {"quick": QUICK, "thorough": THOROUGH}


def default_budget() -> Budget:
    """Return the budget named by ``LOANFLOW_BUDGET``, or ``thorough`` if the variable is unset."""
    name = os.environ.get("LOANFLOW_BUDGET", "thorough")
    if name not in BUDGETS:
        raise ValueError(
            f"LOANFLOW_BUDGET must be one of {', '.join(BUDGETS)}, not {name!r}"
        )
    return BUDGETS[name]
