"""Spark-native analytics for drone-fleet field telemetry.

`swarmlens.jobs` runs each job over a folder of tables; the subpackages hold
the column rules (`functions`), readers and writers (`sources`), DataFrame
operators (`operators`), jobs that store outputs (`plans`) and streaming jobs
(`streaming`).
"""
