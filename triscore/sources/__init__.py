"""Readers and writers: tables, SequenceFiles, text files and stage outputs."""
