"""Structured Streaming forms of the extract jobs.

Extract files land in a folder; a file stream source picks them up,
``wholetext`` keeps each file one row so line numbers are exact, and a
stream-static join attaches the file's batch metadata. Progress lives in
each query's checkpoint folder, so a stopped query resumes where it left
off without losing or repeating files.
"""
