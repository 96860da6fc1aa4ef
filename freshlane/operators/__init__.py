"""DataFrame operators of the pipeline: cleaning, checks, rollups and reports."""
