"""DataFrame-to-DataFrame operators of the regression workflow."""
