"""passbook: bank-statement analytics on Spark.

Turns statement table rows into one typed transaction table, enriches each
transaction (payment method, category, counterparty), and computes spending
reports: period summaries, category trends, savings rate and merchant
behaviour.  Every operator is a DataFrame transformation built from Spark's
own functions, so the same code serves one account or millions.
"""

__version__ = "0.1.0"
