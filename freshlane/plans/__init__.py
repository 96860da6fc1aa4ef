"""Multi-step jobs: incremental cleaning, scheduled refresh and named jobs."""
