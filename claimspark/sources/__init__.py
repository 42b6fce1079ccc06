"""Scans and sinks: typed table reads, document and XML exchange, attachments."""
