"""Jobs that chain operators and persist their results, so that a rerun resumes where the previous run stopped."""
