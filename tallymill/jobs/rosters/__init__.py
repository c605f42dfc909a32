"""Jobs for care-provider rosters uploaded as workbooks."""
