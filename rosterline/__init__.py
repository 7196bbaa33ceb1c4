"""Conform, publish and analyse health-plan enrollment data on Apache Spark."""

__version__ = "0.1.0"
