"""The audit on Structured Streaming: ingest, scoring, roll-ups and narratives per micro-batch."""
