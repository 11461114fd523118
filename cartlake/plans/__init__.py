"""Batch jobs that process incoming files through the bronze, silver and gold layers."""
