"""Runnable jobs: each reads a dataset folder and returns the job's table."""
