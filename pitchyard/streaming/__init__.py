"""Structured Streaming variants of ingestion and history: raw envelope
ingestion, the latest state of every match, and type-2 team history merged
once per micro-batch.  Progress lives in checkpoints; sinks are versioned
tables committed through a small log, so a replayed micro-batch is a no-op."""
