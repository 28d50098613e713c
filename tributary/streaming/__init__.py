"""Structured Streaming jobs: ingestion, run state, lineage edges, alerts,
relays and orchestrator log tailing."""
