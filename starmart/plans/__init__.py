"""End-to-end loads over the star schema: build, append, merge, export and resumable ingest."""
