"""DataFrame-to-DataFrame operators of the warehouse, built from native Spark expressions."""
