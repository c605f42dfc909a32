"""Calendar availability and meeting scheduling jobs."""
