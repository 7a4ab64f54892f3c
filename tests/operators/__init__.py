"""Unit tests for individual operators and functions, using small inputs and hand-computed expected results."""
