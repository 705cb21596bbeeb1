"""Readers of the landed input tables and writers of published results."""
