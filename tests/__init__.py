"""Tests for meterlake."""
