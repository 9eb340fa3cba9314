"""Table writers. Existing files are only ever removed by Spark's own overwrite modes."""
