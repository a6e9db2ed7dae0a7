"""kwhouse: Spark jobs that turn landed charging-network feeds into warehouse tables.

The package is organised by kind of work:

- ``kwhouse.functions``: column expressions (parsing, keys, clocks, energy rules).
- ``kwhouse.operators``: DataFrame-to-DataFrame operators (dedup, lookups, day split, upsert).
- ``kwhouse.sources``: reading landed feeds and page envelopes, the warehouse store.
- ``kwhouse.plans``: table builders, the six load pipelines and the report jobs.
- ``kwhouse.streaming``: Structured Streaming loads of the session and authorization feeds.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
