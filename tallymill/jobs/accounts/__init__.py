"""Store account jobs: profiles, exports and warehouse reads."""
