"""Composed plans: reports over the stored tables and the pipeline jobs that maintain them."""
