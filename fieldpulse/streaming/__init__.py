"""Streaming queries: landing, consolidation, export, monitors and the monitoring pipeline."""
