"""Table operators: ``DataFrame -> DataFrame`` functions over every series at once."""
