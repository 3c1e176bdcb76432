"""DataFrame-to-DataFrame operators of the loss model."""
