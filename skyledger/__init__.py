"""skyledger: airline booking data processing on Apache Spark.

Reports, bulk write jobs with audit trails, integrity audits, schema changes,
row-level drift / dry-run / undo and streaming maintenance of the booking
tables, all expressed as DataFrame transformations over parquet.
"""

__version__ = "0.1.0"
