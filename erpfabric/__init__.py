"""ERP analytics on Spark.

Reads purchasing, sales, ledger and stock extracts of several ERP systems, cleans and
standardizes them, and builds procurement, P&L and product-margin marts plus the finance,
supplier, inventory and forecasting metrics around them. Every operator is a function
over DataFrames; the jobs in :mod:`erpfabric.jobs` bind them to a folder of landed tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
