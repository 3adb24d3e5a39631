"""Fraud screening for retail transactions on Apache Spark.

``functions``  column expressions: parsing, type coercion, formatting, random values
``operators``  DataFrame transformations: scoring, reports, behavioural rules, backtests
``sources``    topics, CSV directories, versioned tables and synthetic transactions
``streaming``  the streaming scoring job and live views
``models``     machine learning models for scoring and segmentation
``jobs``       batch jobs that read from and write to storage
``plans``      the catalog of named queries over a directory of Parquet tables
``llm``        corpus preparation for language models; no other package depends on it
"""

__version__ = "0.2.0"
