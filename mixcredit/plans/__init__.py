"""Named jobs over a folder of attribution tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; the functions compose
the operators of ``mixcredit.operators`` the way a reporting run does.
"""
