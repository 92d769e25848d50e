"""DataFrame -> DataFrame operators of the schedule domain."""
