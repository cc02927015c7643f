"""Batch jobs that read stored inputs, apply operators and models, and write the outputs."""
