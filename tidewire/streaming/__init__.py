"""Structured Streaming jobs: topic ingest, the stateful price-change stream,
enrichment, gold appends, running summaries, windowed aggregations and the
window join, plus helpers that drain a topic folder through them."""
