"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables use an isolated scratch lake in the cluster's shared folder, so they
never modify existing data. To persist the output, call the jobs in `tierfolio.plans`.

Each module has a companion `<module>_sql` with independent reference queries in DuckDB SQL.
"""
