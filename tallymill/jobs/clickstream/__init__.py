"""Store clickstream jobs: extracts, searches, impressions, activity and daily partitions."""
