"""Data cleaning, reports, models and streaming jobs for health panel data on Apache Spark.

A panel is a table with one row per entity and period, such as a country and a year.
"""
