"""Whole-stage jobs and the named jobs over a folder of tables."""
