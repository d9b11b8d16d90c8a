"""Readers for stored tables and landed feed responses, and the REST feed source."""
