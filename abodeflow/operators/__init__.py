"""``DataFrame -> DataFrame`` transforms, one module per phase of the work."""
