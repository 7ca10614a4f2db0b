"""Curation, reconciliation and analysis of electricity interval meter data on Spark."""

__version__ = "0.1.0"
