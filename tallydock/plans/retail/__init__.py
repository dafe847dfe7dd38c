"""Jobs that validate, load and archive the retailers' monthly files."""
