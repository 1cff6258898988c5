"""Table pipelines and report jobs over a folder of change-log tables."""
