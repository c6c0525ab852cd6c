"""Structured Streaming jobs over the landing area and the lake.

Data can arrive weeks late and must still be processed, so no job uses a watermark. State that grows with the
number of bars is stored in tables partitioned by day or month, and each batch accesses only the affected partitions.
Spark's state store holds only state bounded by the number of securities.
"""
