"""Readers and writers for report exports, area outlines and revision feeds."""
