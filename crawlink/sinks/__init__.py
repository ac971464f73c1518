"""Writers and readers for URL-keyed JSON records."""
