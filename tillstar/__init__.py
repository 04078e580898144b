"""tillstar: a retail sales warehouse built on Spark DataFrames.

Loads Orders, People and Returns sheets into typed staging tables, builds a
star schema with gap-free surrogate keys and a generated calendar, answers
sales, margin and customer reports, and keeps an audit log of job runs.
"""

__version__ = "0.1.0"
