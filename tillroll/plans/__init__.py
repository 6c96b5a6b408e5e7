"""Multi-step jobs: batch ingest, mart builds, published views, scheduled refresh."""
