"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in
functions, so it stays inside whole-stage code generation.
"""
