"""Training data preparation for language models: filtering, deduplication, mixing and packaging.

All operators in this package follow these conventions:

- Null text is treated as an empty string, and words are delimited by ASCII whitespace.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Randomness comes from seeded hashes, so results are deterministic across reruns and task retries.
- Intermediate tables are written to the directory set in `spark.checkpoint.dir`.
"""
