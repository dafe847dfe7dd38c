"""Jobs that validate, stage and merge the operators' weekly video files."""
