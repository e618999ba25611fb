"""Batch jobs that read a source folder, apply operators and publish to an output folder."""
