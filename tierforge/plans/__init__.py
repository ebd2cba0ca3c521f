"""Named jobs: each takes a SparkSession and the folder of input tables.

A job reads its tables, runs the operators and returns a lazy DataFrame (a
few also write layers or models under the session's shared work folder).
"""
