"""Batch jobs that write and maintain the lake. Each is safe to rerun, even if interrupted."""
