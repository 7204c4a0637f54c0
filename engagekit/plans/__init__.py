"""Jobs: each reads the service's tables from a folder and returns a DataFrame.

A job is ``job(spark, tables_dir)``. It reads the tables it needs with their
declared schemas and composes operators; nothing runs until the caller acts.
"""
