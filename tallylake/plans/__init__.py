"""Batch jobs that read and write the lake with per-tenant isolation."""
