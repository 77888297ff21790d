"""Readers and writers: target lists, input tables, feeds, the history store and scratch space."""
