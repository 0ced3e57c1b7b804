"""Read input tables and files, and publish results atomically."""
