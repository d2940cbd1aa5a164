"""Named queries. Each takes a session and a folder of tables, and returns a DataFrame.

Queries that stand for a job or a service run it in a new scratch folder and return what it wrote.
Beside a query lies a ``.sql`` file of the same name wherever its result can be stated exactly. It is an
independent definition for DuckDB, which the tests compare the query with; see :mod:`.definitions`.
"""
