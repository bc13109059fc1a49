"""Housing and income indicator tables from survey estimates, as PySpark jobs."""

__version__ = "0.1.0"
