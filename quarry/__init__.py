"""quarry: batch and streaming analytics jobs on Spark DataFrames.

Sub-packages:
  sources    readers with explicit schemas, parsers of stored text/JSON, sinks
  functions  column expressions (text cleaning, stored formats, vectors, images)
  operators  DataFrame-to-DataFrame building blocks (ordering, ranking metrics,
             profiling, graphs, geometry, sequences)
  models     rankers trained with Spark MLlib or distributed boosting loops
  plans      end-to-end jobs that read named tables from a folder
  streaming  Structured Streaming versions of the incremental jobs
"""
