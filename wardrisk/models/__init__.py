"""Distributed binary classifiers, with utilities to fit, compare and tune sets of models."""

from wardrisk.models.bayes import GaussianBayes
from wardrisk.models.boosting import BoostedTrees
from wardrisk.models.forest import RandomForest
from wardrisk.models.linear import Logistic
from wardrisk.models.mllib import MLlibClassifier
from wardrisk.models.model_set import ModelSet, SoftVote, fit_models
from wardrisk.models.neighbors import NearestNeighbors
from wardrisk.models.svm import KernelSVM

__all__ = [
    "BoostedTrees",
    "GaussianBayes",
    "KernelSVM",
    "Logistic",
    "MLlibClassifier",
    "ModelSet",
    "NearestNeighbors",
    "RandomForest",
    "SoftVote",
    "fit_models",
]
