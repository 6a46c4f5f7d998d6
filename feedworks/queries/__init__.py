"""Named queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Queries that wrap a job run it against a new warehouse in the session's shared scratch folder and
return its stored output. Most queries also have an equivalent SQL definition in the ``sql`` folder.
"""

from datetime import date

# Default run date for queries.
RUN_DATE = date(2024, 3, 14)
