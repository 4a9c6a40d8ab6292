"""Ingestion jobs: partner files, manually entered lines and raw extract audits."""
