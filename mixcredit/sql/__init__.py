"""Reference SQL of the jobs, for DuckDB over the same tables.

The SQL states what each job returns independently of the Spark code: it is
written with grouped totals joined back where Spark uses windows, so tests
compare two different formulations. Tables are read as views named after the
tables.
"""
