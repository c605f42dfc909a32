"""Issue tracker jobs: weekly reports, trends and current ticket states."""
