"""reelstack: a layered (bronze, silver, gold) film-data pipeline built on Spark.

Raw film-catalogue, rating and streaming-catalogue tables are cleaned into silver
views, kept current with change capture and upserts, and turned into analytic
marts, a star schema, data-quality checks, dead-letter queues and monitoring
queries.  Every step is a DataFrame (or Structured Streaming) transformation, so
Catalyst plans it and the work scales with the cluster.
"""

from reelstack.session import configure, DEFAULT_NOW

__all__ = ["configure", "DEFAULT_NOW"]
