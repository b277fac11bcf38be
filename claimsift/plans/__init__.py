"""Jobs that connect operators to their input and output files, with support for stopping and resuming."""
