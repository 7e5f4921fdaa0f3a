"""Structured Streaming jobs: running retail totals, final daily windows,
and request admission with per-key state. Every job takes a source folder,
a checkpoint folder and an output folder, so a restart resumes exactly where
the last committed batch ended."""
