"""Spark jobs for cohort studies and risk modeling on intensive care records."""

__version__ = "0.1.0"
