"""A lakehouse for public-procurement data, built on PySpark.

Raw CSV, ZIP and text files are loaded into string-typed staging tables, typed silver tables and a star schema.
Audits validate each step, streaming jobs keep tables up to date, and reports and models analyze the market.
"""

__version__ = "0.1.0"
