"""Structured Streaming jobs over a landing folder of monthly trip files.

Each layout of the feed lands in its own folder and is read as a file
stream with that layout's declared schema; the streams are unioned into
source rows. Every job keeps its progress in a checkpoint folder, so a
restart takes only files it has not taken before, and runs with an
``availableNow`` trigger: it processes what has landed and stops.
"""
