"""parley: conversation logs to typed analytical tables, on Spark.

The library selects recent dialogs of a business line, assembles their phrases
into ordered transcripts, prompts a chat model per dialog in parallel, recovers
JSON records from the free-text replies and conforms them into a pricing mart of
competitors' cross-border transfer fees, with an outcome for every dialog and a
reason for every refused record.

Layout:

- ``parley.sources``   reading tables (declared schemas, nested and partitioned
  layouts, caller SQL) and writing the mart.
- ``parley.functions`` column expressions shared by the operators (JSON
  validity and typing, name keys, commission figures).
- ``parley.operators`` DataFrame -> DataFrame operators, one per step.
- ``parley.plans``     whole jobs composed from the operators, and one function
  per named query taking ``(spark, tables_dir)``.
- ``parley.streaming`` the incremental versions of the transcript and outcome
  jobs on Structured Streaming.
"""

