"""End-to-end jobs over a folder of catalog tables.

Each job takes a SparkSession and the folder that holds the tables and returns
a DataFrame; many have a DuckDB SQL statement beside them that states the same
result over the same tables, used to test the job.
"""
