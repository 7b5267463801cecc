"""Multi-step jobs that store datasets: layer builds, ingestion and incremental merges."""
