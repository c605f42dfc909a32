"""Search, bulk renaming and impact analysis for a codebase of SQL scripts and table definitions."""
