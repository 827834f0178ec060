"""DataFrame-to-DataFrame operators of the study."""
