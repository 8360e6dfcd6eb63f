"""Readers for the landed input tables and writers for job outputs."""
