"""Jobs: each reads raw extracts from a source folder, runs its operators on
Spark and returns a DataFrame (writing its tables where the job stores them).

Every job function takes ``(spark, source_dir)`` first; written tables go to
``Workspace.for_source(spark, source_dir)`` unless a workspace is given.
"""
