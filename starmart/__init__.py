"""starmart: a Spark engine for star-schema loan marts built from messy feeds.

Subpackages:

- ``functions``: column expressions (date/number/flag parsers, surrogate keys);
- ``sources``: declared raw schemas, the versioned table store, endpoint
  responses, database connectors;
- ``operators``: reusable DataFrame operators (conform, upsert, type 2 merge,
  star lookups, checks, audit);
- ``plans``: the loan mart itself, its load, its checks and reports;
- ``streaming``: continuous ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
