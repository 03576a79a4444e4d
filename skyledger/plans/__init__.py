"""Multi-step jobs: bulk procedure runs, log replay, ingest and schema migration."""
