"""Query plan helpers that keep joins, sorts and range queries balanced on skewed data."""
