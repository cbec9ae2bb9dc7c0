"""Writing results: versioned snapshots, clustered layouts and exports."""
