"""Readers and writers: declared table schemas, stage storage and map exports."""
