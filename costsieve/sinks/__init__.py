"""Table writers: overwrite, append by column name, keyed merge into a new version, JDBC."""
