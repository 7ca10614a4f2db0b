"""End-to-end jobs: file-to-file pipelines and batch loads into stored tables."""
