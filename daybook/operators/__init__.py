"""Reusable DataFrame operators: latest version per key, guards, lineage stamps, sampling."""
