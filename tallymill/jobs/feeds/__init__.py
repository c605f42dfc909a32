"""Jobs for the member and purchase CSV feeds."""
