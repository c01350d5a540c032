"""Binomial models of treatment: fitting, scoring and fit reports."""
