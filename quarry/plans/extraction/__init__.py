"""Extraction jobs over stored pages and payloads: fields, links, listings, profiles, resumable runs."""
