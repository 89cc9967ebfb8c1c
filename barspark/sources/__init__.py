"""Readers and writers: landed bar files, vendor responses, scoring requests, sinks."""
