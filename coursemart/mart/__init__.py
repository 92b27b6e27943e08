"""The mart layer: a star schema with gapless surrogate keys."""
