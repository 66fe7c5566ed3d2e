"""Readers and writers: input tables, the landing store and feed responses."""
