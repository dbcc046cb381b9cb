"""Privacy-aware analytics over school questionnaire change events, built on PySpark."""

__version__ = "0.1.0"
