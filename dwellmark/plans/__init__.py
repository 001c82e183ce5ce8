"""Housing jobs and reports. They take DataFrames or zones, so they are storage-agnostic."""
