"""Readers and writers: text lines, flat reviews, review dumps, FASTA, sinks."""
