"""Queries and jobs built from the operators.

Every query has a DataFrame-level function and a ``*_query(spark, folder)``
function that reads the stored tables of ``folder`` and returns the result.
Where plain SQL can state a result, the module holds it as a constant named
for what it computes; the tests compare the query with it.
"""
