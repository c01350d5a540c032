"""Propensity scoring, cohort matching and score comparison on Apache Spark."""

from equipoise.study import CohortSpec, MatchRule

__all__ = ["CohortSpec", "MatchRule"]
