"""Tessera: business analytics on Spark.

Lakehouse jobs (staging, curated and mart tables, column profiling, churn
scoring and explanations, keyword retrieval) and the table-scale work of a back
office (ledgers and statements, payment and bank matching, depreciation,
pricing, stock valuation, material planning, master-data cleaning), written as
DataFrame -> DataFrame functions on Spark SQL, MLlib and Structured Streaming.
"""

__all__ = ["session"]
