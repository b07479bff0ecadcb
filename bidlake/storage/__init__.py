"""Table storage layout and replacement on any file system that Spark can write to."""
