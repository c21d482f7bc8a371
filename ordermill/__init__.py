"""ordermill: purchase-order documents to clean, catalog-matched orders, on Spark.

Every operator is a DataFrame-to-DataFrame function (or a Column expression)
keyed by ``doc_id``.  Jobs in :mod:`ordermill.jobs` read the landing tables from
a base folder and return the result DataFrame of one query.
"""

__version__ = "0.1.0"
