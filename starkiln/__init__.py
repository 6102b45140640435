"""starkiln: a Spark-native retail star-schema ETL and validation library.

It loads delivered CSV sales exports into typed staging tables, builds
customer, product and date dimensions with repeatable surrogate keys,
builds the sales fact, and checks the result. Every step is a
DataFrame -> DataFrame function built from Spark's built-in expressions, so
Catalyst plans the work and it runs unchanged from a laptop to a cluster.

Packages:
    functions   column expressions (date, number, text parsing and checks)
    sources     table reading and the CSV line scanners
    operators   relational building blocks (keys, dimensions, facts, checks,
                reports, approximate statistics)
    plans       end-to-end jobs over a folder of tables, one per named query
    streaming   Structured Streaming jobs with durable, restartable progress
"""

__version__ = "0.1.0"
