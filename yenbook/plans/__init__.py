"""Predefined queries, each taking a Spark session and a folder of Parquet input tables.

A job query is a dry run: it runs the full job against temporary tables initialized from the folder, showing
what the job would do without changing anything. Most queries have a ``.sql`` file of the same name beside
them that defines the result in plain SQL; see ``definitions``.
"""
