"""Readers and writers: report files, the report topic and the layer tables."""
