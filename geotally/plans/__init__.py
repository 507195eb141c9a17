"""End-to-end queries and the batch job entry points."""
