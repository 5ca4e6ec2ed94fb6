"""Column functions.

Each returns a ``Column`` made of built-in Spark expressions. Invalid input yields null instead of
raising an error, and results are independent of the session time zone.
"""

from pyspark.sql import Column

ColumnOrName = Column | str
