"""paddock: motor-racing timing analytics on Apache Spark.

Loads race extracts into validated timing tables, computes race leaderboards
from timing captures and live leaderboards from landed feed payloads, in
batch and with Structured Streaming, for any number of races and sessions at
once. Every job is a DataFrame-in, DataFrame-out function; I/O sits at the
edges in :mod:`paddock.sources`.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
