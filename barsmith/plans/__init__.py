"""Jobs: each reads the stored tables from a folder and returns its result DataFrame.

A job function takes ``(spark, tables_dir)``; where a job publishes a table,
it writes a new version under the warehouse root and returns what it wrote.
"""
