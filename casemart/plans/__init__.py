"""Batch jobs and analyses over incident records."""
