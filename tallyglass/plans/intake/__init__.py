"""Initial profiling of source files before they are used in a study."""
