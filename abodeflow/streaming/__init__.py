"""Structured Streaming jobs.  Each reads its input table as a file stream, keeps its
progress in a checkpoint under the job folder and can be stopped and restarted; the
``run_*`` functions process what is available and return the output table."""
