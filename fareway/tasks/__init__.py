"""Named tasks over a folder of tables.

Each public function takes a ``SparkSession`` and the folder holding the
trip tables (``trip_records``, ``trip_records_v2``, ``landed_files``,
``load_marks``) and returns a DataFrame. Read-only tasks return one lazy
plan; tasks that build layers write them under a fresh folder of the
session's checkpoint directory and return what they wrote, read back.
"""
