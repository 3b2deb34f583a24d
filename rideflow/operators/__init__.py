"""DataFrame-to-DataFrame operators of the pipeline, grouped by layer."""
