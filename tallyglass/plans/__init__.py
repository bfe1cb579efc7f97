"""Analysis pipelines, with one package per analysis.

A package's modules take and return DataFrames. Its ``queries`` module connects them to a directory
of source tables through functions of ``(spark, data_dir)``, and its ``sql`` directory holds
equivalent plain SQL queries used by the tests.
"""
