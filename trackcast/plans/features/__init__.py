"""Feature engineering: dataset splits, encoding, scaling and feature matrices."""
