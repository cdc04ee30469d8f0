"""ledgerlens: where the money goes in a cloud billing export, computed with Spark.

The library reads the provider's nested billing export and answers cost
questions as lazy DataFrames: cost per service after credits, the most
expensive compute, storage and network resources by SKU and label set,
Kubernetes against other compute, preemptible usage, and regular CPU and
memory cost before and after each credit; plus the analyses, export
ingestion and streaming jobs around them.
"""

__version__ = "0.1.0"
