"""Landing JSON files, partitioned fact folders and exports."""
