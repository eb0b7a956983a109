"""Batch jobs that modify a store. Each job can be safely interrupted at any point and rerun."""
