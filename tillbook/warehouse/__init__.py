"""Idempotent jobs that load, maintain, publish and export the stored tables."""
