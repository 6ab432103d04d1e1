"""Batch jobs. Each takes a SparkSession, a source and keyword parameters, and returns a DataFrame.

Jobs that write output also take a `target` directory. Where a job can be expressed in SQL, a
`<job>.sql` file next to its module holds a DuckDB reference query, and the tests compare the two.
"""
