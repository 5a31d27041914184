"""Audio feature clusters, super-genres and principal components of songs."""
