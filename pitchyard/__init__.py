"""pitchyard: a Spark-native warehouse builder for nested football feeds.

Landed JSON envelopes of matches, teams and areas are flattened, cleaned and
merged run by run into a snowflake schema: an area seed, type-2 histories of
competitions and teams, an accumulating calendar, an upserted season table and
an upserted match fact, each gated by data-quality checks.

Subpackages:

* ``functions``  -- column expressions (calendar keys, cleansing, masks, hashes)
* ``operators``  -- table-level building blocks (flatten, dedupe, lookups,
  type-2 history, upserts, checks)
* ``sources``    -- envelope tables, landing folders, CSV seeds, manifests and
  the rate-limited fetcher
* ``plans``      -- the warehouse models, the daily and monthly jobs and the
  per-run reports built from them
* ``streaming``  -- Structured Streaming variants of ingestion and history
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
