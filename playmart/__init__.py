"""A Spark warehouse for a music streaming service.

Loads song catalog files and activity logs into a star schema of song plays, and provides data quality
checks, reports, streaming jobs and models on top of it. See the README for an overview of the packages.
"""

__version__ = "0.2.0"
