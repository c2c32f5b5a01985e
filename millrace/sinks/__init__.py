"""Sinks that write points using each consumer type's schema and duplicate handling rules."""
