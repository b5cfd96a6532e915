"""tidemark: market analytics on Spark.

Price bars, company fundamentals, news and trade ledgers for many symbols are
processed as DataFrames: curated ingest, technical indicators, a weighted stock
screen, news sentiment, direction forecasts with MLlib, trading signals, trade
pairing and performance reporting, in batch and as Structured Streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
