"""Batch entry points. Each validates its arguments first and is safe to rerun if interrupted."""
