"""daybook: daily feeds of changing records turned into clean, queryable history on Spark."""

__version__ = "0.1.0"
