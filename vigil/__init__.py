"""vigil: security and event analytics on Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so the same code runs in batch over stored topic
tables and inside Structured Streaming queries.
"""

__version__ = "0.1.0"
