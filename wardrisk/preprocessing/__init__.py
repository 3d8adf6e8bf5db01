"""Preprocessing stages that convert a feature table to numeric features with no missing values."""

from pyspark.ml import Pipeline

from wardrisk.estimators import ColumnRoles
from wardrisk.preprocessing.scaling import Standardizer

__all__ = ["Standardizer"]
