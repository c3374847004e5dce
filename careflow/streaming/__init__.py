"""Structured Streaming jobs: extracts and feed files cleaned and aggregated as they arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped, and writes its sink so that a replayed batch changes nothing.
"""
