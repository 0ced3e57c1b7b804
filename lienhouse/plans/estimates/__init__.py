"""Single-pass estimates using fixed-size sketches, for when exact aggregation is too expensive."""
