"""tillbook: store-sales analytics on Apache Spark.

Loads a five-table store-sales warehouse (customers, products, stores,
transactions, inventory) from raw feeds, answers the warehouse reports, and
runs the batch job that cleans and reprices sales, builds monthly KPIs,
forecasts next month's revenue and scores customers by recency, frequency and
monetary value (RFM). Every operator is a lazy DataFrame transformation; only
I/O and load validation run actions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
