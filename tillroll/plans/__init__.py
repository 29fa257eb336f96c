"""Jobs that write: loads into raw tables, staging, stored rollups, exports and the nightly run."""
