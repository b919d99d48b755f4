"""shelfstar: a retail star-schema warehouse on PySpark.

Loads calendar, store, product, sales and stock extracts in numbered batches,
checks their quality, upserts them into dimension and fact tables with stable
surrogate keys and audit columns, and answers sales, turnover, basket and
stock reports, all with built-in DataFrame operations.
"""

__version__ = "0.1.0"
