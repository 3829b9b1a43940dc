"""kindred: how alike entities and features are, computed with Spark.

The library one-hot encodes categorical observations into one count vector per
entity and summarises how spread out those vectors are (pairwise Euclidean
distances, their average and its min-max normalisation). It also measures how
alike the columns of a matrix are (exact and sampled cosine similarity).

Modules:

- ``sources``: readers with explicit schemas for the input tables.
- ``functions``: column expressions (label cleaning, vector distances).
- ``operators``: DataFrame operators (encoding, pairs, dispersion, similarity).
- ``plans``: end-to-end jobs that write their intermediate and final tables.
- ``streaming``: Structured Streaming jobs over the observation stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
