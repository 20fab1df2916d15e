"""End-to-end jobs.  Each takes ``(spark, data_dir)`` -- the folder holding the input
tables -- and returns a DataFrame; jobs that must leave files behind write them under
the session's shared work folder (``abodeflow.sources.workspace``)."""
