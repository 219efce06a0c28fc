"""Batch jobs that write data: store setup, full and weekly loads, reports and audits."""
