"""DataFrame-to-DataFrame operators, independent of input and output paths."""
