"""Fitted models: clustering, PCA, a search index, sequence encoders and purchase models."""
