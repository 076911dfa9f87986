"""DataFrame-to-DataFrame steps of the conversion-prediction jobs."""
