"""Batch jobs that write their results: publishing, stored tables and the control log."""
