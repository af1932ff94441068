"""Batch jobs that read from and write to storage. Each can be safely rerun or restarted."""
