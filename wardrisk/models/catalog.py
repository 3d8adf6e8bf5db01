"""The study's ten classifiers, their comparison groups and the hyperparameter grid."""

from wardrisk.models.base import Classifier
from wardrisk.models.bayes import GaussianBayes
from wardrisk.models.boosting import BoostedTrees
from wardrisk.models.forest import RandomForest
from wardrisk.models.linear import Logistic
from wardrisk.models.model_set import SoftVote
from wardrisk.models.neighbors import NearestNeighbors
from wardrisk.models.svm import KernelSVM

# Hyperparameters for each model.
CLASSIFIERS: dict[str, Classifier] = {
    "logistic": Logistic(c=1.0, max_iterations=1000),
    "forest": RandomForest(trees=100),
    "svm": KernelSVM(c=1.0),
    "knn": NearestNeighbors(k=5),
    "bayes": GaussianBayes(),
    "gbm": BoostedTrees(trees=100, depth=3, rate=0.1, min_leaf=1),
    "study_gbm": BoostedTrees(trees=50, depth=2, rate=0.1, min_leaf=10),
    "newton_boost": BoostedTrees(
        trees=100, depth=3, rate=0.1, second_order=True, l2=1.0, min_hessian=1.0
    ),
    "leafwise_boost": BoostedTrees(
        trees=100,
        depth=3,
        rate=0.1,
        min_leaf=20,
        second_order=True,
        min_hessian=0.001,
        max_leaves=31,
    ),
}
CLASSIFIERS["voting"] = SoftVote(
    {name: CLASSIFIERS[name] for name in ("logistic", "study_gbm", "newton_boost")}
)

BASELINE_MODELS = ("logistic", "forest", "gbm", "svm", "knn", "bayes")
ADVANCED_MODELS = ("logistic", "study_gbm", "newton_boost", "leafwise_boost", "voting")

# Number of top features reported per model.
TOP_FEATURES = 15

# Feature counts at each step of recursive feature elimination.
ELIMINATION_SIZES = (40, 35, 30, 25, 20, TOP_FEATURES)

# Search grid for gradient boosting, and the hyperparameters that break ties between candidates.
BOOSTING_GRID = {
    "trees": (50, 100, 150, 200),
    "depth": (2, 4, 6, 8),
    "rate": (0.1, 0.2, 0.3),
    "min_leaf": (5, 10, 15, 20),
}
BOOSTING_TIE_BREAKS = ("rate", "depth", "min_leaf", "trees")
BOOSTING_GRID_BASE = CLASSIFIERS["gbm"]


def get_classifiers(*names: str) -> dict[str, Classifier]:
    return {name: CLASSIFIERS[name] for name in names}
