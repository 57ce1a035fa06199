"""Table readers, feed-line parsing and model export."""
