"""starforge: a PySpark engine that turns raw retail feeds into a clean star schema.

Raw feeds land in a bronze layer with file lineage, are deduplicated, repaired and
typed in silver, and are published in gold as product, customer and date
dimensions and an order-line fact. Reports, quality checks, streaming ingestion
and models run on the same tables. Everything is expressed with DataFrame and SQL
operators so that Spark plans, partitions and scales the work.
"""

__version__ = "0.1.0"
