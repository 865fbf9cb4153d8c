"""DataFrame-to-DataFrame operators of the model builder."""
