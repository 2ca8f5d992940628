"""The staging layer: typed, cleaned views over the raw tables. Nothing here is materialized."""
