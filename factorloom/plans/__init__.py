"""Batch jobs that apply operators to their inputs, write the results and log a summary."""
