"""Checks for missing, duplicate or incorrect data in incoming files, extracts, the lake and the warehouse."""
