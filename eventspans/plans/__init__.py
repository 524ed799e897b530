"""Batch jobs that connect operators to sources and sinks, with steps ordered so an interrupted job is safe to rerun."""
