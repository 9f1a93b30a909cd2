"""Recommender training, slate retrieval and model versioning."""
