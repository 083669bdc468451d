"""Spark jobs that turn bank transfers into account features, risk scores and investigations."""

__version__ = "0.1.0"
