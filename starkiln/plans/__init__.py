"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (and, for jobs that write, an optional warehouse folder) and returns a
DataFrame."""
