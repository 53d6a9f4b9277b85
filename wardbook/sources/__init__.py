"""Readers for the raw inputs: extracts, subsequent downloads, the archive and the correction feed."""
