"""DataFrame-to-DataFrame operators of the review analytics jobs."""
