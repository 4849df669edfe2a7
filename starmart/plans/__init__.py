"""Jobs that read sources, run operators in order and store the results."""
