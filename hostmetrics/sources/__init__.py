"""Table readers, feed parsers and the versioned table store."""
