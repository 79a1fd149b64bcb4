"""kestrel: analytics jobs on Spark's DataFrame, SQL, streaming and ML APIs.

Modules:
    sources    readers and writers: tables, measurement XML, access logs, Avro datums, files, databases
    functions  column expressions: tokens, week starts, epoch seconds, tail probabilities
    operators  reusable DataFrame operators: relational, sampling, graph, features, statistics,
               mining, evaluation and models
    plans      the batch jobs, each a function of (spark, tables_dir) returning a DataFrame
    streaming  Structured Streaming jobs and the helper that runs them to completion
"""

__version__ = "0.1.0"
