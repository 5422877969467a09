"""Training, persistence and inference for the embedding and the two classifiers."""
